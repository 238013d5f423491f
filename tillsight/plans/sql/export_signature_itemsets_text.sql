-- Frequent signature sets as '[5, 8];[1]:120' lines.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
sb AS (SELECT o.order_id, list_sort(list_distinct(list(sig.signature))) AS items FROM o JOIN sig USING (product_id) GROUP BY o.order_id),
n AS (SELECT COUNT(*) AS n FROM sb),
l1 AS (SELECT [s] AS items, COUNT(*) AS freq FROM (SELECT unnest(items) AS s FROM sb) GROUP BY s
       HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l2 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l1 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l3 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l2 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l4 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l3 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l5 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l4 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l6 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l5 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l7 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l6 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
l8 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l7 p JOIN sb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= (SELECT 0.01 * n FROM n)),
sets AS (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3 UNION ALL SELECT * FROM l4 UNION ALL SELECT * FROM l5 UNION ALL SELECT * FROM l6 UNION ALL SELECT * FROM l7 UNION ALL SELECT * FROM l8)
SELECT items, array_to_string(list_transform(items, lambda s: '[' || replace(s, ',', ', ') || ']'), ';') || ':' || CAST(freq AS VARCHAR) AS line FROM sets
