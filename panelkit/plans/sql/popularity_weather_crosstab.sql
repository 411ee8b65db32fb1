-- Panel days per country by stream band and temperature band.
WITH p AS ({{country_daily_panel}}), b AS ({{weather_temperature_bands}})
SELECT p.country, p.daily_popularity, b.temperature_band, CAST(count(*) AS BIGINT) AS days
FROM p JOIN b ON b.country = p.country AND b.date = p.date
GROUP BY 1, 2, 3
