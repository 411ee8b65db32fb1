-- Monthly means of the daily country weather, each day weighing equally.
WITH d AS ({{daily_country_weather}})
SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, avg(temperature_c) AS temperature_c,
       avg(precipitation_mm) AS precipitation_mm, CAST(count(*) AS BIGINT) AS days
FROM d GROUP BY country, date_trunc('month', date)
