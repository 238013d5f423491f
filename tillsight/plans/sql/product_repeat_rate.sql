-- Buyers, repeat buyers (the product in two or more of the user's baskets) and their ratio, per product.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
b AS (SELECT product_id, user_id, COUNT(DISTINCT order_id) AS n FROM o GROUP BY product_id, user_id)
SELECT product_id, COUNT(*) AS n_buyers, COUNT(*) FILTER (WHERE n >= 2) AS n_repeat_buyers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM b GROUP BY product_id
