-- Items above 1,000 by distinct lines and by baskets.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f)
SELECT 'rows' AS unit, product_id AS item, COUNT(*) AS n FROM d GROUP BY product_id HAVING COUNT(*) > 1000
UNION ALL
SELECT 'baskets', product_id, COUNT(DISTINCT order_id) FROM o GROUP BY product_id HAVING COUNT(DISTINCT order_id) > 1000
