-- Age-band target populations against the total estimate per municipality and year (tolerance 5%).
WITH parsed AS (
  SELECT response_id, ano, fetched_at,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
         THEN json_extract(body, '$[*]') END AS recs
  FROM population_responses WHERE status = 200
), chosen AS (
  SELECT * FROM parsed
  WHERE recs IS NOT NULL AND len(recs) > 0
    AND list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT'))
  QUALIFY row_number() OVER (PARTITION BY ano ORDER BY fetched_at DESC, response_id DESC) = 1
), records AS (
  SELECT ano, i AS pos,
    regexp_replace(json_extract_string(recs[i], '$.geo_code'), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS municipality_code,
    regexp_replace(json_extract_string(recs[i], '$.value'), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS v
  FROM chosen, range(2, len(recs) + 1) AS r(i)
), estimates AS (
  SELECT ano, municipality_code, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS estimate
  FROM records
  QUALIFY row_number() OVER (PARTITION BY ano, municipality_code ORDER BY pos DESC) = 1
), muni AS (
  SELECT municipality_code AS code FROM municipalities WHERE regexp_full_match(municipality_code, '[0-9]{7}')
), prefix AS (
  SELECT substr(code, 1, 6) AS p, min(code) AS code FROM muni GROUP BY 1 HAVING count(*) = 1
), cand AS (
  SELECT *, regexp_replace(regexp_replace(municipality_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                           '\.0$', '') AS c
  FROM age_population
), cleaned AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(c, '[0-9]{7}') THEN m.code WHEN regexp_full_match(c, '[0-9]{6}') THEN p.code END AS municipality_code,
    ano, age_min, age_max, population
  FROM cand LEFT JOIN muni m ON c = m.code LEFT JOIN prefix p ON c = p.p
), bands AS (
  SELECT municipality_code, ano, sum(population)::BIGINT AS band_total
  FROM cleaned WHERE municipality_code IS NOT NULL AND population IS NOT NULL
  GROUP BY municipality_code, ano
)
SELECT b.municipality_code, b.ano, b.band_total, e.estimate,
  CASE WHEN e.estimate = 0 THEN NULL ELSE b.band_total::DOUBLE / e.estimate END AS ratio,
  CASE WHEN e.estimate = 0 THEN true ELSE abs(b.band_total::DOUBLE / e.estimate - 1) > 0.05 END AS mismatch
FROM bands b JOIN estimates e ON b.municipality_code = e.municipality_code AND b.ano = e.ano
WHERE e.estimate IS NOT NULL
