-- Per file year and text column: rows, nulls, blanks, missing-value tokens and distinct values.
WITH long AS (
  SELECT ano,
    unnest(['record_id', 'patient_id', 'patient_age', 'patient_birth_date', 'patient_sex', 'patient_race_code',
      'patient_municipality_code', 'facility_id', 'facility_municipality_code', 'vaccine_code', 'vaccine_name',
      'dose_description', 'application_date', 'lot', 'manufacturer', 'source_system', 'source_key']) AS col,
    unnest([record_id, patient_id, patient_age, patient_birth_date, patient_sex, patient_race_code,
      patient_municipality_code, facility_id, facility_municipality_code, vaccine_code, vaccine_name,
      dose_description, application_date, lot, manufacturer, source_system, source_key]) AS v
  FROM dose_rows
), trimmed AS (
  SELECT ano, col, v, regexp_replace(v, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS t FROM long
)
SELECT ano, col AS "column", count(*) AS "rows",
  count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND t = '') AS blanks,
  count(*) FILTER (WHERE lower(t) IN ('na', 'n/a', 'null', 'ignorado', '-')) AS tokens,
  count(DISTINCT v) AS "distinct"
FROM trimmed GROUP BY ano, col
