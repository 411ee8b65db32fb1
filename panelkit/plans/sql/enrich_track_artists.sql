-- Artist ids of charted tracks from each track's latest usable reply.
WITH charted AS (SELECT DISTINCT string_split(url, '/')[-1] AS track_id FROM chart_entries),
ok AS (SELECT * FROM track_lookups WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
latest AS (SELECT track_id, arg_max(body, (requested_at, lookup_id)) AS body FROM ok GROUP BY track_id)
SELECT DISTINCT l.track_id, unnest(json_extract_string(l.body, '$.artists[*].id')) AS artist_id
FROM latest l WHERE l.track_id IN (SELECT track_id FROM charted)
