-- Streams credited to each artist per region and day.
WITH ca AS ({{charts_artists}})
SELECT region, date, artist_id, CAST(sum(streams) AS BIGINT) AS streams, CAST(count(*) AS BIGINT) AS entries
FROM ca GROUP BY region, date, artist_id
