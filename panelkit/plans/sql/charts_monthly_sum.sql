-- Total top200 streams and distinct charted days per region and month.
SELECT region, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(streams) AS BIGINT) AS streams, CAST(count(DISTINCT date) AS BIGINT) AS days
FROM chart_entries
WHERE chart = 'top200'
GROUP BY region, date_trunc('month', date)
