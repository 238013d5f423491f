-- Valid 'p;c,c' lines: product as written, categories in written order.
WITH l AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9)) AS t FROM text_exports WHERE starts_with(file_name, 'product_signatures') AND trim(line, ' ' || chr(9)) <> ''),
f AS (SELECT *, list_transform(string_split(t, ';'), lambda v: trim(v, ' ' || chr(9))) AS f FROM l),
g AS (SELECT *, list_transform(string_split(f[2], ','), lambda v: trim(v, ' ' || chr(9))) AS c FROM f WHERE len(f) = 2)
SELECT line_id, file_name, f[1] AS product_id, list_transform(c, lambda v: TRY_CAST(v AS INTEGER)) AS categories
FROM g WHERE f[1] <> '' AND (len(c) >= 1 AND list_bool_and(list_transform(c, lambda v: regexp_full_match(v, '[0-9]+') AND COALESCE(TRY_CAST(v AS INTEGER) BETWEEN 1 AND 20, false))))
