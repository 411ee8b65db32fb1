-- Charted country-days that the panel lacks, with what each of its sources knows of them.
WITH d AS ({{charts_daily_sum}}), p AS ({{country_daily_panel}}), g AS ({{charts_genre_popularity}}), w AS ({{daily_country_weather}}), i AS ({{wdi_interpolated}})
SELECT region, date, streams, (region, date) IN (SELECT (region, date) FROM g) AS has_genres,
       (region, date) IN (SELECT (country, date) FROM w) AS has_weather, (region, date) IN (SELECT (country, date) FROM i) AS has_indicators
FROM d WHERE (region, date) NOT IN (SELECT (country, date) FROM p)
