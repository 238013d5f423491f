-- Six further products for hold-out baskets whose last product is hidden, by rules between two products.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
b AS (SELECT DISTINCT order_id, product_id FROM o),
least_n AS (SELECT GREATEST(8, CEIL(COUNT(DISTINCT order_id) * 0.0001)) AS m FROM b),
single AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id HAVING COUNT(*) >= (SELECT m FROM least_n)),
rules AS (SELECT x.product_id AS item, y.product_id AS consequent, COUNT(*)::DOUBLE / ANY_VALUE(s.n) AS confidence
  FROM b x JOIN single s ON s.product_id = x.product_id JOIN b y ON y.order_id = x.order_id AND y.product_id <> x.product_id
  GROUP BY x.product_id, y.product_id HAVING COUNT(*) >= (SELECT m FROM least_n) AND COUNT(*)::DOUBLE / ANY_VALUE(s.n) >= 0.1),
hd AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
hf AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM hd),
ho AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM hf),
hk AS (SELECT * FROM ho WHERE product_id IN (SELECT product_id FROM d)),
last AS (SELECT order_id, arg_max(product_id, line_id) AS hidden FROM hk GROUP BY order_id),
vis AS (SELECT DISTINCT user_id, order_id, hidden, product_id FROM hk JOIN last USING (order_id) WHERE product_id <> hidden),
offers AS (SELECT order_id, consequent, MAX(confidence) AS confidence FROM vis JOIN rules ON item = product_id GROUP BY order_id, consequent),
fresh AS (SELECT * FROM offers WHERE NOT EXISTS (SELECT 1 FROM vis WHERE vis.order_id = offers.order_id AND vis.product_id = consequent)),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY confidence DESC, consequent DESC) AS r FROM fresh),
lists AS (SELECT order_id, list(consequent ORDER BY r) AS suggestions FROM ranked WHERE r <= 6 GROUP BY order_id)
SELECT user_id, CAST(order_id AS BIGINT) AS order_id, hidden, COALESCE(suggestions, []) AS suggestions,
  COALESCE(list_contains(suggestions, hidden), false) AS hit
FROM (SELECT DISTINCT user_id, order_id, hidden FROM vis) LEFT JOIN lists USING (order_id)
