-- Which sources carry each country name, compared exactly.
WITH c AS (SELECT DISTINCT region AS name FROM chart_entries WHERE chart = 'top200'),
w AS (SELECT DISTINCT country AS name FROM ({{daily_country_weather}})),
i AS (SELECT DISTINCT country AS name FROM ({{wdi_normalized}})),
n AS (SELECT name FROM c UNION SELECT name FROM w UNION SELECT name FROM i)
SELECT n.name, c.name IS NOT NULL AS in_charts, w.name IS NOT NULL AS in_weather, i.name IS NOT NULL AS in_indicators,
       (c.name IS NOT NULL AND w.name IS NOT NULL AND i.name IS NOT NULL) AS in_all
FROM n LEFT JOIN c ON c.name = n.name LEFT JOIN w ON w.name = n.name LEFT JOIN i ON i.name = n.name
