-- Hold-out baskets with a product category among the top 5.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, list_sort(list_distinct(list(CAST(c AS INTEGER)))) AS categories,
        array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
users AS (SELECT DISTINCT user_id FROM d),
uc AS (SELECT user_id, category, COUNT(*) AS n FROM (
  SELECT user_id, category_1 AS category FROM d UNION ALL SELECT user_id, category_2 FROM d
  UNION ALL SELECT user_id, category_3 FROM d) WHERE category IS NOT NULL GROUP BY ALL),
tc_all AS (SELECT u.user_id, k.k AS category, COALESCE(uc.n, 0) AS n_lines,
  ROW_NUMBER() OVER (PARTITION BY u.user_id ORDER BY COALESCE(uc.n, 0) DESC, k.k) AS position
  FROM users u CROSS JOIN range(1, 21) AS k(k) LEFT JOIN uc ON uc.user_id = u.user_id AND uc.category = k.k),
tc AS (SELECT user_id, position, category, n_lines FROM tc_all WHERE position <= 5),
hd AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
hf AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM hd),
ho AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM hf),
hb AS (SELECT DISTINCT user_id, order_id, product_id FROM ho WHERE product_id IN (SELECT product_id FROM d)),
hbo AS (SELECT DISTINCT user_id, order_id FROM hb),
hits AS (SELECT hbo.user_id, hbo.order_id, EXISTS (SELECT 1 FROM hb JOIN sig USING (product_id) JOIN tc r
  ON r.user_id = hb.user_id AND list_contains(sig.categories, r.category) WHERE hb.order_id = hbo.order_id) AS hit FROM hbo)
SELECT * FROM hits
