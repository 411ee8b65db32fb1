-- The flagship panel: genre shares, daily total and band, weather and indicators per country and day.
WITH s AS ({{charts_genre_popularity}}), p AS ({{charts_daily_popularity}}), d AS ({{charts_daily_sum}}),
     wt AS ({{daily_country_weather}}), w AS ({{wdi_interpolated}})
SELECT s.region AS country, s.date, d.streams AS daily_streams, p.popularity AS daily_popularity,
       wt.temperature_c, wt.precipitation_mm,
       w.rural_population_percent AS wdi_rural_population_percent,
       w.fertility_rate AS wdi_fertility_rate,
       w.gdp_per_capita_usd AS wdi_gdp_per_capita_usd,
       w.mobile_subscriptions_per_100 AS wdi_mobile_subscriptions_per_100,
       w.refugee_population_promille AS wdi_refugee_population_promille,
       s.pop AS genre_pop,
       s.rap AS genre_rap,
       s.rock AS genre_rock,
       s.edm AS genre_edm,
       s.hip_hop AS genre_hip_hop,
       s.trap_latino AS genre_trap_latino,
       s.reggaeton AS genre_reggaeton,
       s.electropop AS genre_electropop,
       s.dance_pop AS genre_dance_pop,
       s.pop_rap AS genre_pop_rap,
       s.musica_mexicana AS genre_musica_mexicana,
       s.trap AS genre_trap,
       s.modern_rock AS genre_modern_rock,
       s.classic_rock AS genre_classic_rock,
       s.uk_pop AS genre_uk_pop,
       s.k_pop AS genre_k_pop,
       s.tropical_house AS genre_tropical_house,
       s.melodic_rap AS genre_melodic_rap,
       s.canadian_pop AS genre_canadian_pop,
       s.modern_bollywood AS genre_modern_bollywood
FROM s
JOIN p ON p.region = s.region AND p.date = s.date
JOIN d ON d.region = s.region AND d.date = s.date
JOIN wt ON wt.country = s.region AND wt.date = s.date
JOIN w ON w.country = s.region AND w.date = s.date
ORDER BY country, date
