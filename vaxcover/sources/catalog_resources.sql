-- One row per listed resource of every answer routed to the API, in list order.
WITH objects AS (
  SELECT response_id, dataset_slug, ano, status,
         CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' THEN body END AS body
  FROM catalog_responses
), api AS (
  SELECT response_id, dataset_slug, ano, body FROM objects
  WHERE status BETWEEN 200 AND 399 AND body IS NOT NULL
    AND json_type(body, '$.success') = 'BOOLEAN' AND json_extract_string(body, '$.success') = 'true'
    AND json_type(body, '$.result.resources') = 'ARRAY'
)
SELECT response_id, dataset_slug, ano, i::INT AS pos,
  json_extract_string(body, '$.result.resources[' || i || '].id') AS resource_id,
  json_extract_string(body, '$.result.resources[' || i || '].name') AS name,
  json_extract_string(body, '$.result.resources[' || i || '].format') AS format,
  json_extract_string(body, '$.result.resources[' || i || '].url') AS url
FROM api, range(0, json_array_length(body, '$.result.resources')::BIGINT) AS r(i)
