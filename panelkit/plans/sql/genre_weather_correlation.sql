-- Pearson correlation of temperature with each genre share per country over the panel.
WITH p AS ({{country_daily_panel}}),
l AS (
  SELECT country, temperature_c, genre, share FROM p
  UNPIVOT INCLUDE NULLS (share FOR genre IN (genre_pop AS 'pop', genre_rap AS 'rap', genre_rock AS 'rock', genre_edm AS 'edm',
    genre_hip_hop AS 'hip hop', genre_trap_latino AS 'trap latino', genre_reggaeton AS 'reggaeton',
    genre_electropop AS 'electropop', genre_dance_pop AS 'dance pop', genre_pop_rap AS 'pop rap',
    genre_musica_mexicana AS 'musica mexicana', genre_trap AS 'trap', genre_modern_rock AS 'modern rock',
    genre_classic_rock AS 'classic rock', genre_uk_pop AS 'uk pop', genre_k_pop AS 'k-pop',
    genre_tropical_house AS 'tropical house', genre_melodic_rap AS 'melodic rap', genre_canadian_pop AS 'canadian pop',
    genre_modern_bollywood AS 'modern bollywood'))
), b AS (SELECT * FROM l WHERE temperature_c IS NOT NULL AND share IS NOT NULL),
g AS (SELECT DISTINCT country, genre FROM l)
SELECT g.country, g.genre, CAST(coalesce(s.n, 0) AS BIGINT) AS n_days, s.r AS correlation
FROM g LEFT JOIN (
  SELECT country, genre, count(*) AS n,
         CASE WHEN count(*) >= 2 AND min(temperature_c) < max(temperature_c) AND min(share) < max(share)
              THEN corr(temperature_c, share) END AS r
  FROM b GROUP BY 1, 2) s ON s.country = g.country AND s.genre = g.genre
