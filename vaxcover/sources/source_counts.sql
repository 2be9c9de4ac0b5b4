-- Resources per year of each dataset's resolved list (API answer or scraped pages), and
-- municipalities per landed year of population estimates.
WITH answers AS (
  SELECT response_id, dataset_slug, ano, status, fetched_at,
    CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' THEN body END AS obj
  FROM catalog_responses
), routed AS (
  SELECT *,
    CASE
      WHEN status IS NULL THEN 'error'
      WHEN status BETWEEN 200 AND 399 AND obj IS NOT NULL
           AND coalesce(json_type(obj, '$.success') = 'BOOLEAN' AND json_extract_string(obj, '$.success') = 'true', false)
           THEN 'api'
      WHEN status BETWEEN 200 AND 399 THEN 'error'
      WHEN status >= 400 THEN 'scrape'
      ELSE 'error'
    END AS route
  FROM answers
  QUALIFY row_number() OVER (PARTITION BY dataset_slug ORDER BY fetched_at DESC, response_id DESC) = 1
), api AS (
  SELECT ano, CASE WHEN json_type(obj, '$.result.resources') = 'ARRAY'
                   THEN json_array_length(obj, '$.result.resources') ELSE 0 END AS n
  FROM routed WHERE route = 'api'
), scrape_sets AS (
  SELECT dataset_slug, ano FROM routed WHERE route = 'scrape'
), page AS (
  SELECT dataset_slug, url, status, html FROM dataset_pages
  QUALIFY row_number() OVER (PARTITION BY dataset_slug ORDER BY fetched_at DESC, page_id DESC) = 1
), links AS (
  SELECT DISTINCT p.dataset_slug, regexp_extract(p.url, '^(.*?://[^/]*)', 1) || l.path AS link
  FROM page p, unnest(regexp_extract_all(p.html, 'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"', 1)) AS l(path)
  WHERE p.status = 200
), res AS (
  SELECT url, status, html FROM resource_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), linked AS (
  SELECT l.dataset_slug, r.status,
    coalesce(regexp_matches(r.html, '(?i)https?://[^"<> ]+\.(?:zip|csv)(?:\?[^"<> ]*)?'), false) AS has_data
  FROM links l LEFT JOIN res r ON r.url = l.link
), scraped AS (
  SELECT s.ano, count(*) FILTER (WHERE k.has_data) AS n
  FROM scrape_sets s JOIN page p ON p.dataset_slug = s.dataset_slug AND p.status = 200
  LEFT JOIN linked k ON k.dataset_slug = s.dataset_slug
  GROUP BY s.dataset_slug, s.ano
  HAVING count(*) FILTER (WHERE k.dataset_slug IS NOT NULL AND (k.status IS NULL OR k.status <> 200)) = 0
), pni AS (
  SELECT ano, sum(n)::BIGINT AS n FROM (SELECT * FROM api UNION ALL SELECT * FROM scraped)
  GROUP BY ano HAVING sum(n) > 0
), pop AS (
  SELECT ano,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
         THEN json_extract(body, '$[*]') END AS recs
  FROM population_responses WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY ano ORDER BY fetched_at DESC, response_id DESC) = 1
), ibge AS (
  SELECT ano, (len(recs) - 1)::BIGINT AS n FROM pop
  WHERE recs IS NOT NULL AND len(recs) > 0
    AND list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT'))
    AND NOT list_bool_or(list_transform(recs, lambda r:
        len(list_filter(json_keys(r), lambda k: NOT list_contains(json_keys(recs[1]), k))) > 0))
)
SELECT 'pni' AS source, ano, n FROM pni
UNION ALL
SELECT 'ibge' AS source, ano, n FROM ibge
