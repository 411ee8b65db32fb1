-- The ten most-streamed top200 tracks per region and year, ties by track id.
WITH t AS (
  SELECT region, CAST(year(date) AS INTEGER) AS year, substr(url, 34) AS track_id, CAST(sum(streams) AS BIGINT) AS total_streams
  FROM chart_entries WHERE chart = 'top200' GROUP BY 1, 2, 3 HAVING sum(streams) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY region, year ORDER BY total_streams DESC, track_id ASC) AS position FROM t
)
SELECT region, year, CAST(position AS INTEGER) AS position, track_id, total_streams FROM r WHERE position <= 10
