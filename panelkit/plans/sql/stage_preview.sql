-- The first twenty daily country weather rows in key order.
SELECT * FROM ({{daily_country_weather}}) ORDER BY country, date LIMIT 20
