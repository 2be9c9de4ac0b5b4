-- Raw dose text with blanks and missing-value tokens made null; one row per raw row.
WITH t AS (
  SELECT record_id, ingested_at,
    regexp_replace(patient_age, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS patient_age,
    regexp_replace(patient_sex, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS patient_sex,
    regexp_replace(patient_birth_date, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS patient_birth_date,
    regexp_replace(patient_municipality_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS patient_municipality_code,
    regexp_replace(facility_municipality_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS facility_municipality_code,
    regexp_replace(vaccine_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS vaccine_code,
    regexp_replace(vaccine_name, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS vaccine_name,
    regexp_replace(dose_description, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS dose_description,
    regexp_replace(application_date, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS application_date,
    regexp_replace(lot, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS lot
  FROM dose_rows
)
SELECT record_id, ingested_at,
  CASE WHEN patient_age = '' OR lower(patient_age) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE patient_age END AS patient_age,
  CASE WHEN patient_sex = '' OR lower(patient_sex) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE patient_sex END AS patient_sex,
  CASE WHEN patient_birth_date = '' OR lower(patient_birth_date) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE patient_birth_date END AS patient_birth_date,
  CASE WHEN patient_municipality_code = '' OR lower(patient_municipality_code) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE patient_municipality_code END AS patient_municipality_code,
  CASE WHEN facility_municipality_code = '' OR lower(facility_municipality_code) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE facility_municipality_code END AS facility_municipality_code,
  CASE WHEN vaccine_code = '' OR lower(vaccine_code) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE vaccine_code END AS vaccine_code,
  CASE WHEN vaccine_name = '' OR lower(vaccine_name) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE vaccine_name END AS vaccine_name,
  CASE WHEN dose_description = '' OR lower(dose_description) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE dose_description END AS dose_description,
  CASE WHEN application_date = '' OR lower(application_date) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE application_date END AS application_date,
  CASE WHEN lot = '' OR lower(lot) IN ('na', 'n/a', 'null', 'ignorado', '-') THEN NULL ELSE lot END AS lot
FROM t
