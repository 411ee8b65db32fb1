-- Readings tagged with the greatest non-NULL country of their station.
WITH st AS (
  SELECT station_id, max(country) AS country FROM weather_stations
  WHERE country IS NOT NULL GROUP BY station_id
)
SELECT st.country, CAST(r.date AS DATE) AS date, r.avg_temp_c AS temperature_c, r.precipitation_mm
FROM weather_readings r JOIN st ON r.station_id = st.station_id
