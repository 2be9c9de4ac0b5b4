-- SHA-256 and byte size of every fetched content.
SELECT archive_id, source_url, sha256(content) AS sha256, octet_length(content)::BIGINT AS size
FROM dose_archives WHERE content IS NOT NULL
