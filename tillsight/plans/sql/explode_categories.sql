-- One row per distinct line and filled slot.
WITH d AS (SELECT DISTINCT * FROM purchase_log)
SELECT line_id, 1 AS slot, category_1 AS category, user_id, product_id, purchase FROM d WHERE category_1 IS NOT NULL
UNION ALL SELECT line_id, 2, category_2, user_id, product_id, purchase FROM d WHERE category_2 IS NOT NULL
UNION ALL SELECT line_id, 3, category_3, user_id, product_id, purchase FROM d WHERE category_3 IS NOT NULL
