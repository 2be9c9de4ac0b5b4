-- Resource links of each status-200 dataset page, left to right, made absolute.
WITH found AS (
  SELECT page_id, dataset_slug, url,
         regexp_extract_all(html, 'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"', 1) AS paths
  FROM dataset_pages WHERE status = 200
)
SELECT page_id, dataset_slug, (i - 1)::INT AS pos, paths[i] AS path,
       regexp_extract(url, '^(.*?://[^/]*)', 1) || paths[i] AS link
FROM found, range(1, len(paths) + 1) AS r(i)
