-- Exact total of top200 streams per region and day.
SELECT region, date, CAST(sum(streams) AS BIGINT) AS streams
FROM chart_entries
WHERE chart = 'top200'
GROUP BY region, date
