-- Each user's baskets in order id order, with their count.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
b AS (SELECT ANY_VALUE(user_id) AS user_id, CAST(order_id AS BIGINT) AS order_id,
             list_sort(list_distinct(list(product_id))) AS items FROM o GROUP BY order_id)
SELECT user_id, list({'order_id': order_id, 'items': items} ORDER BY order_id) AS baskets,
       CAST(COUNT(*) AS INTEGER) AS n_baskets FROM b GROUP BY user_id
