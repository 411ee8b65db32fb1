-- Chart career of each track in each region on the top200 chart.
SELECT region, substr(url, 34) AS track_id, CAST(count(DISTINCT date) AS BIGINT) AS days,
       min(rank) AS best_rank, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(streams) AS BIGINT) AS total_streams
FROM chart_entries WHERE chart = 'top200'
GROUP BY region, substr(url, 34)
