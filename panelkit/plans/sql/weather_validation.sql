-- Readings failing a check, with the first failing check as reason.
WITH k AS (SELECT DISTINCT station_id FROM weather_stations),
r AS (
  SELECT w.station_id, w.date, CASE
    WHEN k.station_id IS NULL THEN 'unknown_station'
    WHEN CAST(CAST(w.date AS DATE) AS TIMESTAMP) <> w.date THEN 'not_midnight'
    WHEN w.min_temp_c IS NOT NULL AND w.avg_temp_c IS NOT NULL AND w.max_temp_c IS NOT NULL
         AND NOT (w.min_temp_c <= w.avg_temp_c AND w.avg_temp_c <= w.max_temp_c) THEN 'temp_order'
    WHEN (w.avg_temp_c IS NOT NULL AND w.avg_temp_c NOT BETWEEN -90 AND 60) OR w.precipitation_mm < 0
         OR w.snow_depth_mm < 0 THEN 'bad_value'
  END AS reason
  FROM weather_readings w LEFT JOIN k ON k.station_id = w.station_id
)
SELECT station_id, date, reason FROM r WHERE reason IS NOT NULL
