-- Mean and sample deviation of the daily totals per region and calendar year.
WITH daily AS (
  SELECT region, date, sum(streams) AS streams
  FROM chart_entries WHERE chart = 'top200' GROUP BY region, date
)
SELECT region, CAST(year(date) AS INTEGER) AS year,
       avg(streams)::DOUBLE AS stream_avg, stddev_samp(streams)::DOUBLE AS stream_dev
FROM daily GROUP BY region, year(date)
