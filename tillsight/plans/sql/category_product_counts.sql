-- Lines per (category, product), once per filled slot.
WITH d AS (SELECT DISTINCT line_id, product_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT product_id, category_1 AS category FROM d UNION ALL SELECT product_id, category_2 FROM d
      UNION ALL SELECT product_id, category_3 FROM d)
SELECT CAST(category AS INTEGER) AS category, product_id, COUNT(*) AS n FROM c WHERE category IS NOT NULL
GROUP BY category, product_id
