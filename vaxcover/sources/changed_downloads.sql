-- URLs fetched at least twice with status 200, their distinct contents and the latest hash.
WITH ok AS (
  SELECT source_url, archive_id, fetched_at, sha256(content) AS sha
  FROM dose_archives WHERE status = 200 AND content IS NOT NULL
)
SELECT source_url, count(*) AS fetches, count(DISTINCT sha) AS versions, count(DISTINCT sha) > 1 AS changed,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_max(sha, (fetched_at, archive_id)) AS last_sha256
FROM ok GROUP BY source_url HAVING count(*) >= 2
