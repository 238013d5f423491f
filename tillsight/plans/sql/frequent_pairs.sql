-- Pairs of frequent items (over 1,000 lines) together in more than 40 baskets.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
fi AS (SELECT product_id FROM d GROUP BY product_id HAVING COUNT(*) > 1000),
bi AS (SELECT DISTINCT order_id, product_id FROM o WHERE product_id IN (SELECT product_id FROM fi))
SELECT a.product_id AS item_a, b.product_id AS item_b, COUNT(*) AS n_baskets
FROM bi a JOIN bi b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) > 40
