-- Weather, indicators and mean traits of the tracks charted in a country on a day.
WITH usable AS (
  SELECT * FROM track_lookups WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
), latest AS (
  SELECT track_id, arg_max(body, (requested_at, lookup_id)) AS body FROM usable GROUP BY track_id
), traits AS (
  SELECT track_id, CASE WHEN json_type(body, '$.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.popularity') AS DOUBLE) END AS popularity,
         CASE WHEN json_type(body, '$.duration_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.duration_ms') AS DOUBLE) END AS duration_ms,
         CASE WHEN json_type(body, '$.explicit') = 'BOOLEAN' THEN CAST(json_extract_string(body, '$.explicit') = 'true' AS DOUBLE) END AS explicit
  FROM latest
), charted AS (SELECT DISTINCT region, date, track_id FROM ({{charts_fmt}})),
days AS (
  SELECT c.region, c.date, count(*) AS tracks, count(t.track_id) AS known_tracks, avg(popularity) AS mean_popularity,
         avg(duration_ms) AS mean_duration_ms, avg(explicit) AS explicit_share
  FROM charted c LEFT JOIN traits t ON t.track_id = c.track_id GROUP BY c.region, c.date
)
SELECT w.country, w.date, w.temperature_c, w.precipitation_mm, i.rural_population_percent AS wdi_rural_population_percent, i.fertility_rate AS wdi_fertility_rate,
       i.gdp_per_capita_usd AS wdi_gdp_per_capita_usd, i.mobile_subscriptions_per_100 AS wdi_mobile_subscriptions_per_100,
       i.refugee_population_promille AS wdi_refugee_population_promille, tracks, known_tracks, mean_popularity, mean_duration_ms, explicit_share
FROM days JOIN ({{daily_country_weather}}) w ON w.country = days.region AND w.date = days.date
JOIN ({{wdi_interpolated}}) i ON i.country = days.region AND i.date = days.date
