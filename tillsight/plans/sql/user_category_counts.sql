-- Lines per (user, category), once per filled slot.
WITH d AS (SELECT DISTINCT line_id, user_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT user_id, category_1 AS category FROM d UNION ALL SELECT user_id, category_2 FROM d
      UNION ALL SELECT user_id, category_3 FROM d)
SELECT user_id, CAST(category AS INTEGER) AS category, COUNT(*) AS n FROM c WHERE category IS NOT NULL GROUP BY ALL
