-- One row per record of every status-200 population answer, or one error row per malformed answer.
WITH parsed AS (
  SELECT response_id, ano,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
         THEN json_extract(body, '$[*]') END AS recs
  FROM population_responses WHERE status = 200
), classified AS (
  SELECT *,
    CASE WHEN recs IS NULL THEN 'invalid'
         WHEN len(recs) = 0 THEN 'empty'
         WHEN NOT list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT')) THEN 'invalid'
    END AS error
  FROM parsed
)
SELECT response_id, ano, (i - 1)::INT AS pos, i = 1 AS is_label,
  json_extract_string(recs[i], '$.geo_code') AS geo_code,
  json_extract_string(recs[i], '$.geo_name') AS geo_name,
  json_extract_string(recs[i], '$.period') AS period,
  json_extract_string(recs[i], '$.measure') AS measure,
  json_extract_string(recs[i], '$.unit') AS unit,
  json_extract_string(recs[i], '$.value') AS value,
  len(list_filter(json_keys(recs[i]), lambda k: NOT list_contains(json_keys(recs[1]), k)))::INT AS extra_keys,
  NULL::VARCHAR AS error
FROM classified, range(1, len(recs) + 1) AS r(i)
WHERE error IS NULL
UNION ALL
SELECT response_id, ano, NULL::INT, NULL::BOOLEAN, NULL, NULL, NULL, NULL, NULL, NULL, NULL::INT, error
FROM classified WHERE error IS NOT NULL
