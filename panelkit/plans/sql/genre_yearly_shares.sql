-- Each listed genre's share of the region's yearly top200 streams.
WITH y AS (
  SELECT region, year(date) AS year, sum(streams) AS total FROM chart_entries WHERE chart = 'top200' GROUP BY 1, 2
  HAVING sum(streams) > 0
), cg AS ({{charts_genres}}),
g AS (SELECT region, year(date) AS year, genre, sum(streams) AS s FROM cg GROUP BY 1, 2, 3),
names(genre) AS (VALUES ('pop'), ('rap'), ('rock'), ('edm'), ('hip hop'), ('trap latino'), ('reggaeton'), ('electropop'),
  ('dance pop'), ('pop rap'), ('musica mexicana'), ('trap'), ('modern rock'), ('classic rock'), ('uk pop'), ('k-pop'),
  ('tropical house'), ('melodic rap'), ('canadian pop'), ('modern bollywood'))
SELECT y.region, CAST(y.year AS INTEGER) AS year, n.genre, coalesce(CAST(g.s AS DOUBLE) / CAST(y.total AS DOUBLE), 0.0) AS share
FROM y CROSS JOIN names n LEFT JOIN g ON g.region = y.region AND g.year = y.year AND g.genre = n.genre
