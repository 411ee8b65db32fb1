-- URLs whose fixed-offset and last-segment track ids differ.
WITH u AS (SELECT DISTINCT url FROM chart_entries),
ids AS (SELECT url, substr(url, 34) AS offset_id, string_split(url, '/')[-1] AS segment_id FROM u)
SELECT url, offset_id, segment_id FROM ids WHERE offset_id IS DISTINCT FROM segment_id
