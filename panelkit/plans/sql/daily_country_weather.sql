-- Mean station weather per country and day, 2017-01-01 to 2021-12-31.
SELECT s.country, CAST(r.date AS DATE) AS date,
       avg(r.avg_temp_c) AS temperature_c, coalesce(avg(r.precipitation_mm), 0.0) AS precipitation_mm
FROM weather_readings r JOIN weather_stations s ON r.station_id = s.station_id
WHERE s.country IS NOT NULL
  AND CAST(r.date AS DATE) BETWEEN DATE '2017-01-01' AND DATE '2021-12-31'
GROUP BY s.country, CAST(r.date AS DATE)
HAVING count(r.avg_temp_c) > 0
