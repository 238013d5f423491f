-- Orders as sets of their products' signatures.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
cats AS (
  SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
  UNION ALL SELECT product_id, category_3 FROM d
),
sig AS (
  SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
  FROM cats WHERE c IS NOT NULL GROUP BY product_id
)
SELECT ANY_VALUE(o.user_id) AS user_id, CAST(o.order_id AS BIGINT) AS order_id,
       list_sort(list_distinct(list(s.signature))) AS items
FROM o JOIN sig s USING (product_id) GROUP BY o.order_id
