-- Valid cohort lines: six-field tuple, then user ids.
WITH l AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9)) AS t FROM text_exports WHERE starts_with(file_name, 'cohorts') AND trim(line, ' ' || chr(9)) <> ''),
f AS (SELECT *, list_transform(string_split(t, ';'), lambda v: trim(v, ' ' || chr(9))) AS f FROM l),
g AS (SELECT *, list_transform(string_split(f[1], ','), lambda v: trim(v, ' ' || chr(9))) AS tu, list_transform(string_split(f[2], ','), lambda v: trim(v, ' ' || chr(9))) AS u FROM f WHERE len(f) = 2)
SELECT line_id, tu[1] AS gender, tu[2] AS age, TRY_CAST(tu[3] AS INTEGER) AS occupation,
       TRY_CAST(tu[4] AS INTEGER) AS marital_status, tu[5] AS stay_years, tu[6] AS city_category,
       list_transform(u, lambda v: TRY_CAST(v AS BIGINT)) AS users
FROM g WHERE len(tu) = 6 AND (regexp_full_match(tu[3], '-?[0-9]+') AND TRY_CAST(tu[3] AS BIGINT) IS NOT NULL) AND TRY_CAST(tu[3] AS INTEGER) IS NOT NULL
  AND (regexp_full_match(tu[4], '-?[0-9]+') AND TRY_CAST(tu[4] AS BIGINT) IS NOT NULL) AND TRY_CAST(tu[4] AS INTEGER) IS NOT NULL
  AND len(u) >= 1 AND list_bool_and(list_transform(u, lambda v: (regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)))
