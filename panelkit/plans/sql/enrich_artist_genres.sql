-- Genres of the artists of charted tracks, from each artist's latest usable reply.
WITH typed AS (
  SELECT *, CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS usable FROM artist_lookups
), latest AS (
  SELECT artist_id, arg_max(body, (requested_at, lookup_id)) AS body FROM typed WHERE usable GROUP BY artist_id
)
SELECT DISTINCT artist_id, unnest(CAST(json_extract(body, '$.genres') AS VARCHAR[])) AS genre
FROM latest WHERE artist_id IN (SELECT artist_id FROM ({{enrich_track_artists}}))
