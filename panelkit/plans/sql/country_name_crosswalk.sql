-- Every spelling of a country, its most frequent code and the charted region that it stands for.
WITH charted AS (SELECT DISTINCT region AS name FROM chart_entries WHERE region IS NOT NULL),
rows AS (SELECT country AS name, iso3 AS code FROM weather_stations UNION ALL SELECT country_name, country_code FROM indicator_values),
names AS (SELECT name FROM charted UNION SELECT name FROM rows WHERE name IS NOT NULL),
ranked AS (SELECT name, code, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, code) AS place FROM rows WHERE code IS NOT NULL GROUP BY name, code),
coded AS (SELECT names.name, code FROM names LEFT JOIN ranked ON ranked.name = names.name AND place = 1)
SELECT c.name, c.code AS country_code,
       CASE WHEN c.name IN (SELECT name FROM charted) THEN c.name
            ELSE (SELECT min(o.name) FROM coded o WHERE o.code = c.code AND o.name IN (SELECT name FROM charted)) END AS region
FROM coded c
