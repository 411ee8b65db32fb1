-- Streams per region and day in twenty genre columns, zero-filled.
WITH cg AS ({{charts_genres}})
SELECT region, date,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'pop'), 0) AS BIGINT) AS pop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'rap'), 0) AS BIGINT) AS rap,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'rock'), 0) AS BIGINT) AS rock,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'edm'), 0) AS BIGINT) AS edm,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'hip hop'), 0) AS BIGINT) AS hip_hop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'trap latino'), 0) AS BIGINT) AS trap_latino,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'reggaeton'), 0) AS BIGINT) AS reggaeton,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'electropop'), 0) AS BIGINT) AS electropop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'dance pop'), 0) AS BIGINT) AS dance_pop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'pop rap'), 0) AS BIGINT) AS pop_rap,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'musica mexicana'), 0) AS BIGINT) AS musica_mexicana,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'trap'), 0) AS BIGINT) AS trap,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'modern rock'), 0) AS BIGINT) AS modern_rock,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'classic rock'), 0) AS BIGINT) AS classic_rock,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'uk pop'), 0) AS BIGINT) AS uk_pop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'k-pop'), 0) AS BIGINT) AS k_pop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'tropical house'), 0) AS BIGINT) AS tropical_house,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'melodic rap'), 0) AS BIGINT) AS melodic_rap,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'canadian pop'), 0) AS BIGINT) AS canadian_pop,
       CAST(coalesce(sum(streams) FILTER (WHERE genre = 'modern bollywood'), 0) AS BIGINT) AS modern_bollywood
FROM cg WHERE genre IN ('pop', 'rap', 'rock', 'edm', 'hip hop', 'trap latino', 'reggaeton', 'electropop', 'dance pop', 'pop rap', 'musica mexicana', 'trap', 'modern rock', 'classic rock', 'uk pop', 'k-pop', 'tropical house', 'melodic rap', 'canadian pop', 'modern bollywood')
GROUP BY region, date
