-- Band of each country-day's temperature by its z-score within the country's year.
WITH d AS ({{daily_country_weather}}),
s AS (SELECT country, year(date) AS year, avg(temperature_c) AS mu, stddev_samp(temperature_c) AS sd FROM d GROUP BY 1, 2),
z AS (SELECT d.country, d.date, d.temperature_c, (d.temperature_c - s.mu) / NULLIF(s.sd, 0) AS z
      FROM d JOIN s ON s.country = d.country AND s.year = year(d.date))
SELECT country, date, temperature_c,
       CASE WHEN z < -1.5 THEN 'VERY LOW' WHEN z < -0.5 THEN 'LOW'
            WHEN z > 1.5 THEN 'VERY HIGH' WHEN z > 0.5 THEN 'HIGH' ELSE 'AVERAGE' END AS temperature_band
FROM z
