-- Valid 'p:n' lines.
WITH l AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9)) AS t FROM text_exports WHERE starts_with(file_name, 'popularity') AND trim(line, ' ' || chr(9)) <> ''),
f AS (SELECT *, list_transform(string_split(t, ':'), lambda v: trim(v, ' ' || chr(9))) AS f FROM l)
SELECT line_id, f[1] AS product_id, TRY_CAST(f[2] AS BIGINT) AS popularity
FROM f WHERE len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
