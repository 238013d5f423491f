-- Each signature's products in rank order as 'signature;p,p'.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f), cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
pop AS (SELECT product_id, COUNT(*) AS popularity FROM d GROUP BY product_id),
rk AS (SELECT signature, product_id, ROW_NUMBER() OVER (PARTITION BY signature ORDER BY popularity DESC, product_id DESC) AS r
       FROM sig JOIN pop USING (product_id))
SELECT signature, signature || ';' || array_to_string(list(product_id ORDER BY r), ',') AS line FROM rk GROUP BY signature
