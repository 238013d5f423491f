-- One row per non-empty field of valid 'u;c,c:n;c:n' lines.
WITH l AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9)) AS t FROM text_exports WHERE starts_with(file_name, 'user_signatures') AND trim(line, ' ' || chr(9)) <> ''),
f AS (SELECT *, list_transform(string_split(t, ';'), lambda v: trim(v, ' ' || chr(9))) AS f FROM l),
g AS (SELECT *, list_transform(list_filter(f[2:], lambda v: v <> ''), lambda s: list_transform(string_split(s, ':'), lambda v: trim(v, ' ' || chr(9)))) AS s FROM f),
v AS (SELECT * FROM g WHERE (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND len(s) >= 1 AND list_bool_and(list_transform(s, lambda x:
        len(x) = 2 AND (len(list_transform(string_split(x[1], ','), lambda v: trim(v, ' ' || chr(9)))) >= 1 AND list_bool_and(list_transform(list_transform(string_split(x[1], ','), lambda v: trim(v, ' ' || chr(9))), lambda v: regexp_full_match(v, '[0-9]+') AND COALESCE(TRY_CAST(v AS INTEGER) BETWEEN 1 AND 20, false)))) AND regexp_full_match(x[2], '[0-9]+') AND TRY_CAST(x[2] AS BIGINT) IS NOT NULL))),
u AS (SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, generate_subscripts(s, 1) AS field_no, unnest(s) AS x FROM v)
SELECT line_id, CAST(field_no AS INTEGER) AS field_no, user_id, array_to_string(list_transform(string_split(x[1], ','), lambda v: trim(v, ' ' || chr(9))), ',') AS signature,
       TRY_CAST(x[2] AS BIGINT) AS n FROM u
