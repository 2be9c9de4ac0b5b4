-- Every distinct raw facility or residence code with its clean seven-digit code, or a reason.
WITH raw AS (
  SELECT facility_municipality_code AS raw FROM dose_rows
  UNION SELECT patient_municipality_code FROM dose_rows
), cand AS (
  SELECT raw, regexp_replace(regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                             '\.0$', '') AS c
  FROM raw
), muni AS (
  SELECT municipality_code AS code FROM municipalities WHERE regexp_full_match(municipality_code, '[0-9]{7}')
), prefix AS (
  SELECT substr(code, 1, 6) AS p, min(code) AS code FROM muni GROUP BY 1 HAVING count(*) = 1
), looked AS (
  SELECT raw, c,
    CASE WHEN regexp_full_match(c, '[0-9]{7}') THEN m.code WHEN regexp_full_match(c, '[0-9]{6}') THEN p.code END AS code
  FROM cand LEFT JOIN muni m ON c = m.code LEFT JOIN prefix p ON c = p.p
)
SELECT raw, code,
  CASE WHEN c IS NULL OR c = '' THEN 'missing'
       WHEN NOT regexp_full_match(c, '[0-9]{6,7}') THEN 'malformed'
       WHEN code IS NULL THEN 'unknown' END AS reason
FROM looked
