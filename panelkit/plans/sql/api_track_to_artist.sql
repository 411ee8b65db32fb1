-- Parsed artist names of the greatest artists text of each charted track.
WITH charted AS (SELECT DISTINCT substr(url, 34) AS track_id FROM chart_entries WHERE chart = 'top200'),
best AS (
  SELECT track_id, max(artists) AS t FROM track_catalog
  WHERE track_id IN (SELECT track_id FROM charted) GROUP BY track_id
)
SELECT track_id, artist
FROM (SELECT track_id,
             unnest(list_filter(string_split(CASE WHEN length(t) > 4 THEN substr(t, 3, length(t) - 4) ELSE '' END, ''', '''),
                                lambda e: e <> '')) AS artist
      FROM best WHERE t IS NOT NULL)
