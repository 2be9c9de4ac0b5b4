-- Each resource link once per dataset page at its first position, ranked in first-seen order.
WITH found AS (
  SELECT page_id, dataset_slug, url,
         regexp_extract_all(html, 'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"', 1) AS paths
  FROM dataset_pages WHERE status = 200
), links AS (
  SELECT page_id, dataset_slug, (i - 1)::INT AS pos, regexp_extract(url, '^(.*?://[^/]*)', 1) || paths[i] AS link
  FROM found, range(1, len(paths) + 1) AS r(i)
), firsts AS (
  SELECT page_id, dataset_slug, link, min(pos) AS first_pos FROM links GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY first_pos)::INT AS rank FROM firsts
