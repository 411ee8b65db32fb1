-- The genres of each artist's latest usable reply, in reply order.
WITH usable AS (
  SELECT * FROM artist_lookups WHERE CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT artist_id, coalesce(CAST(json_extract(arg_max(body, (requested_at, lookup_id)), '$.genres') AS VARCHAR[]), []) AS genres, max(requested_at) AS fetched_at
FROM usable GROUP BY artist_id
