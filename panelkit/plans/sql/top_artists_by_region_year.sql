-- The ten most-streamed artists per region and year, ties by artist id.
WITH ca AS ({{charts_artists}}),
t AS (
  SELECT region, CAST(year(date) AS INTEGER) AS year, artist_id, CAST(sum(streams) AS BIGINT) AS total_streams
  FROM ca GROUP BY 1, 2, 3 HAVING sum(streams) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY total_streams DESC, artist_id ASC) AS position FROM t
)
SELECT region, year, CAST(position AS INTEGER) AS position, artist_id, total_streams FROM r WHERE position <= 10
