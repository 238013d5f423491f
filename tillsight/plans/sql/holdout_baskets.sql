-- Hold-out orders numbered on all lines, then unseen products removed.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f)
SELECT ANY_VALUE(user_id) AS user_id, CAST(order_id AS BIGINT) AS order_id,
       list_sort(list_distinct(list(product_id))) AS items
FROM o WHERE product_id IN (SELECT product_id FROM purchase_log)
GROUP BY order_id
