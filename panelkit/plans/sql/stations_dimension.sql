-- One row per station id with its greatest country and listing count.
SELECT station_id, max(country) AS country, CAST(count(*) AS BIGINT) AS listings
FROM weather_stations GROUP BY station_id
