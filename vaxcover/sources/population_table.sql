-- Typed municipal population per year from the latest answer of each year that parses cleanly.
WITH parsed AS (
  SELECT response_id, ano, fetched_at,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
         THEN json_extract(body, '$[*]') END AS recs
  FROM population_responses WHERE status = 200
), valid AS (
  SELECT * FROM parsed
  WHERE recs IS NOT NULL AND len(recs) > 0
    AND list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT'))
), chosen AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY ano ORDER BY fetched_at DESC, response_id DESC) = 1
), records AS (
  SELECT ano, i AS pos,
    regexp_replace(json_extract_string(recs[i], '$.geo_code'), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS municipality_code,
    regexp_replace(json_extract_string(recs[i], '$.geo_name'), ' - [A-Za-z]{2}$', '') AS name,
    regexp_replace(json_extract_string(recs[i], '$.value'), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS v
  FROM chosen, range(2, len(recs) + 1) AS r(i)
)
SELECT ano, municipality_code, name,
  CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS population
FROM records
QUALIFY row_number() OVER (PARTITION BY ano, municipality_code ORDER BY pos DESC) = 1
