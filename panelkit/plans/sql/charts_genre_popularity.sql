-- Each genre's share of all top200 streams of the region and day.
WITH g AS ({{charts_daily_genres}}), d AS ({{charts_daily_sum}})
SELECT g.region, g.date,
       g.pop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS pop,
       g.rap / NULLIF(CAST(d.streams AS DOUBLE), 0) AS rap,
       g.rock / NULLIF(CAST(d.streams AS DOUBLE), 0) AS rock,
       g.edm / NULLIF(CAST(d.streams AS DOUBLE), 0) AS edm,
       g.hip_hop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS hip_hop,
       g.trap_latino / NULLIF(CAST(d.streams AS DOUBLE), 0) AS trap_latino,
       g.reggaeton / NULLIF(CAST(d.streams AS DOUBLE), 0) AS reggaeton,
       g.electropop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS electropop,
       g.dance_pop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS dance_pop,
       g.pop_rap / NULLIF(CAST(d.streams AS DOUBLE), 0) AS pop_rap,
       g.musica_mexicana / NULLIF(CAST(d.streams AS DOUBLE), 0) AS musica_mexicana,
       g.trap / NULLIF(CAST(d.streams AS DOUBLE), 0) AS trap,
       g.modern_rock / NULLIF(CAST(d.streams AS DOUBLE), 0) AS modern_rock,
       g.classic_rock / NULLIF(CAST(d.streams AS DOUBLE), 0) AS classic_rock,
       g.uk_pop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS uk_pop,
       g.k_pop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS k_pop,
       g.tropical_house / NULLIF(CAST(d.streams AS DOUBLE), 0) AS tropical_house,
       g.melodic_rap / NULLIF(CAST(d.streams AS DOUBLE), 0) AS melodic_rap,
       g.canadian_pop / NULLIF(CAST(d.streams AS DOUBLE), 0) AS canadian_pop,
       g.modern_bollywood / NULLIF(CAST(d.streams AS DOUBLE), 0) AS modern_bollywood
FROM g JOIN d ON g.region = d.region AND g.date = d.date
