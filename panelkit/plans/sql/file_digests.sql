-- Byte size and SHA-256 of every landing file.
SELECT file_name, CAST(octet_length(content) AS BIGINT) AS size, sha256(content) AS digest FROM landing_files
