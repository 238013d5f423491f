-- Product sets in at least 100 baskets, filed under their least frequent item.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
pb AS (SELECT order_id, list_sort(list_distinct(list(product_id))) AS items FROM o GROUP BY order_id),
l1 AS (SELECT [p] AS items, COUNT(*) AS freq FROM (SELECT unnest(items) AS p FROM pb) GROUP BY p HAVING COUNT(*) >= 100),
l2 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l1 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l3 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l2 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l4 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l3 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l5 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l4 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l6 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l5 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l7 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l6 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l8 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l7 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l9 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l8 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
l10 AS (SELECT list_append(items, x) AS items, COUNT(*) AS freq FROM (
  SELECT p.items, unnest(b.items) AS x FROM l9 p JOIN pb b ON list_has_all(b.items, p.items))
  WHERE x > items[-1] GROUP BY 1 HAVING COUNT(*) >= 100),
sets AS (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3 UNION ALL SELECT * FROM l4 UNION ALL SELECT * FROM l5 UNION ALL SELECT * FROM l6 UNION ALL SELECT * FROM l7 UNION ALL SELECT * FROM l8 UNION ALL SELECT * FROM l9 UNION ALL SELECT * FROM l10),
one AS (SELECT items[1] AS item, freq AS n FROM sets WHERE len(items) = 1),
ex AS (SELECT s.items, s.freq, unnest(s.items) AS item FROM sets s)
SELECT arg_min(ex.item, (one.n, ex.item)) AS suffix, ex.items, CAST(ex.freq AS BIGINT) AS freq
FROM ex JOIN one USING (item) GROUP BY ex.items, ex.freq
