-- Latest recorded digest of each file name.
SELECT file_name, arg_max(digest, recorded_at) AS digest, max(recorded_at) AS recorded_at
FROM load_manifest GROUP BY file_name
