-- Baskets cut to items in at least 100 baskets, by count then id, descending.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
bi AS (SELECT DISTINCT user_id, order_id, product_id FROM o),
cnt AS (SELECT product_id, COUNT(*) AS n FROM bi GROUP BY product_id HAVING COUNT(*) >= 100)
SELECT ANY_VALUE(user_id) AS user_id, CAST(order_id AS BIGINT) AS order_id,
       list(product_id ORDER BY n DESC, product_id DESC) AS items
FROM bi JOIN cnt USING (product_id) GROUP BY order_id
