-- Valid 'u;order;p,p' lines, items in written order.
WITH l AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9)) AS t FROM text_exports WHERE starts_with(file_name, 'baskets') AND trim(line, ' ' || chr(9)) <> ''),
f AS (SELECT *, list_transform(string_split(t, ';'), lambda v: trim(v, ' ' || chr(9))) AS f FROM l),
g AS (SELECT *, list_transform(string_split(f[3], ','), lambda v: trim(v, ' ' || chr(9))) AS i FROM f WHERE len(f) = 3)
SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS order_id, i AS items
FROM g WHERE (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) AND (len(i) >= 1 AND list_bool_and(list_transform(i, lambda v: v <> '')))
