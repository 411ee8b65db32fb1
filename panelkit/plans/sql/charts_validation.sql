-- Chart rows failing a check, with the first failing check as reason.
WITH r AS (
  SELECT *, CASE
    WHEN title IS NULL OR artist IS NULL OR url IS NULL OR region IS NULL OR chart IS NULL OR rank IS NULL
         OR date IS NULL OR trend IS NULL THEN 'null_field'
    WHEN chart NOT IN ('top200', 'viral50') THEN 'bad_chart'
    WHEN (chart = 'top200' AND rank NOT BETWEEN 1 AND 200) OR (chart = 'viral50' AND rank NOT BETWEEN 1 AND 50) THEN 'bad_rank'
    WHEN NOT regexp_full_match(url, 'https://open\.tunecast\.test/track/[A-Za-z0-9]{22}') THEN 'bad_url'
    WHEN date NOT BETWEEN DATE '2017-01-01' AND DATE '2021-12-31' THEN 'bad_date'
    WHEN chart = 'top200' AND (streams IS NULL OR streams < 0) THEN 'bad_streams'
  END AS reason
  FROM chart_entries
)
SELECT title, rank, date, artist, url, region, chart, trend, streams, reason FROM r WHERE reason IS NOT NULL
