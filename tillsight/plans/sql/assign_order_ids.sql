-- Global order numbering: +1 at each line whose user differs from the
-- previous distinct line's, in line_id order.
WITH d AS (SELECT DISTINCT line_id, user_id, product_id FROM purchase_log),
f AS (
  SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d
)
SELECT line_id, user_id, product_id,
       CAST(SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS order_id
FROM f
