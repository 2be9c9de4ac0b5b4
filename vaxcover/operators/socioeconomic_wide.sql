-- One typed row per municipality and census year from the long indicator table.
WITH muni AS (
  SELECT municipality_code AS code FROM municipalities WHERE regexp_full_match(municipality_code, '[0-9]{7}')
), prefix AS (
  SELECT substr(code, 1, 6) AS p, min(code) AS code FROM muni GROUP BY 1 HAVING count(*) = 1
), cand AS (
  SELECT *, regexp_replace(regexp_replace(municipality_code, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
                           '\.0$', '') AS c
  FROM socioeconomic
), cleaned AS (
  SELECT CASE WHEN regexp_full_match(c, '[0-9]{7}') THEN m.code WHEN regexp_full_match(c, '[0-9]{6}') THEN p.code END AS code,
         ano, indicator, value, published_on
  FROM cand LEFT JOIN muni m ON c = m.code LEFT JOIN prefix p ON c = p.p
), latest AS (
  SELECT code, ano, indicator,
         regexp_replace(arg_max(value, (published_on, value)), '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') AS v
  FROM cleaned WHERE code IS NOT NULL GROUP BY ALL
), typed AS (
  SELECT code, ano, indicator,
         CASE WHEN v IN ('', '-') THEN NULL ELSE TRY_CAST(replace(replace(v, '.', ''), ',', '.') AS DOUBLE) END AS num
  FROM latest
)
SELECT code AS municipality_code, ano,
  max(num) FILTER (WHERE indicator = 'RENDA_PER_CAPITA') AS income,
  max(num) FILTER (WHERE indicator = 'IDHM') AS hdi,
  max(num) FILTER (WHERE indicator = 'TAXA_URBANIZACAO') AS urban_pct,
  max(num) FILTER (WHERE indicator = 'TAXA_ALFABETIZACAO') AS literacy_pct
FROM typed GROUP BY code, ano
