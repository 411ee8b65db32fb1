-- Charted tracks without a usable non-empty artist reply, with the reason of their latest request.
WITH charted AS (SELECT DISTINCT string_split(url, '/')[-1] AS track_id FROM chart_entries),
valid AS (
  SELECT *, status = 200 AND coalesce(json_valid(body), false) AS parses FROM track_lookups
), typed AS (
  SELECT *, parses AND (CASE WHEN parses THEN json_type(body) = 'OBJECT' ELSE false END) AS usable FROM valid
), tagged AS (
  SELECT *, CASE WHEN usable THEN coalesce(json_array_length(body, '$.artists'), 0) END AS n_artists FROM typed
), good AS (
  SELECT DISTINCT track_id FROM tagged WHERE usable AND n_artists > 0
), latest AS (
  SELECT track_id, arg_max(CASE WHEN status = 404 THEN 'not_found'
                                WHEN usable AND n_artists = 0 THEN 'empty'
                                ELSE 'failed' END, (requested_at, lookup_id)) AS reason
  FROM tagged GROUP BY track_id
)
SELECT c.track_id, coalesce(l.reason, 'never_requested') AS reason
FROM charted c LEFT JOIN latest l ON l.track_id = c.track_id
WHERE c.track_id NOT IN (SELECT track_id FROM good)
