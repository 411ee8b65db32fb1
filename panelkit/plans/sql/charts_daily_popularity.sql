-- Band of each daily total by its z-score within the region's calendar year.
WITH daily AS (
  SELECT region, date, sum(streams)::DOUBLE AS streams
  FROM chart_entries WHERE chart = 'top200' GROUP BY region, date
), stats AS (
  SELECT region, year(date) AS year, avg(streams) AS mu, stddev_samp(streams) AS sd
  FROM daily GROUP BY region, year(date)
), z AS (
  SELECT d.region, d.date, (d.streams - s.mu) / NULLIF(s.sd, 0) AS z
  FROM daily d JOIN stats s ON d.region = s.region AND year(d.date) = s.year
)
SELECT region, date,
       CASE WHEN z < -1.5 THEN 'VERY LOW' WHEN z < -0.5 THEN 'LOW'
            WHEN z > 1.5 THEN 'VERY HIGH' WHEN z > 0.5 THEN 'HIGH' ELSE 'AVERAGE' END AS popularity
FROM z
