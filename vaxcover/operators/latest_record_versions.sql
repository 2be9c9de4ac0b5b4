-- Latest version of each dose record (later arrival, then greater source key, then greater
-- values of the other columns as text, null least), with version and copy counts.
WITH d AS (
  SELECT *, count(*) AS n FROM dose_rows GROUP BY ALL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY record_id ORDER BY
      ingested_at DESC, source_key DESC NULLS LAST, record_id DESC NULLS LAST, patient_id DESC NULLS LAST,
      patient_age DESC NULLS LAST, patient_birth_date DESC NULLS LAST, patient_sex DESC NULLS LAST,
      patient_race_code DESC NULLS LAST, patient_municipality_code DESC NULLS LAST, facility_id DESC NULLS LAST,
      facility_municipality_code DESC NULLS LAST, vaccine_code DESC NULLS LAST, vaccine_name DESC NULLS LAST,
      dose_description DESC NULLS LAST, application_date DESC NULLS LAST, lot DESC NULLS LAST,
      manufacturer DESC NULLS LAST, source_system DESC NULLS LAST, ano::VARCHAR DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY record_id) AS versions,
    sum(n) OVER (PARTITION BY record_id) AS copies
  FROM d
)
SELECT record_id, patient_id, patient_age, patient_birth_date, patient_sex, patient_race_code,
  patient_municipality_code, facility_id, facility_municipality_code, vaccine_code, vaccine_name,
  dose_description, application_date, lot, manufacturer, source_system, ano, source_key, ingested_at,
  versions::INT AS versions, copies::INT AS copies
FROM ranked WHERE rn = 1
