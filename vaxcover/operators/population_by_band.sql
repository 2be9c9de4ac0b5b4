-- Target population per municipality, year and age band, with codes cleaned and repeats counted once.
WITH muni AS (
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
)
SELECT municipality_code, ano, age_min, max(age_max) AS age_max, sum(population)::BIGINT AS population
FROM cleaned WHERE municipality_code IS NOT NULL AND population IS NOT NULL
GROUP BY municipality_code, ano, age_min
