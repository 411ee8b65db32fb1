-- Artists of charted tracks without a usable non-empty genre reply, with the reason of their latest request.
WITH artists AS (SELECT DISTINCT artist_id FROM ({{enrich_track_artists}})),
typed AS (
  SELECT *, CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS usable FROM artist_lookups
), tagged AS (
  SELECT *, CASE WHEN usable THEN coalesce(json_array_length(body, '$.genres'), 0) END AS n FROM typed
), latest AS (
  SELECT artist_id, bool_or(coalesce(n, 0) > 0) AS done,
         arg_max(CASE WHEN status = 404 THEN 'not_found' WHEN usable AND n = 0 THEN 'empty' ELSE 'failed' END, (requested_at, lookup_id)) AS reason
  FROM tagged GROUP BY artist_id
)
SELECT a.artist_id, coalesce(l.reason, 'never_requested') AS reason
FROM artists a LEFT JOIN latest l ON l.artist_id = a.artist_id WHERE NOT coalesce(l.done, false)
