-- Categories in any slot, with the distinct lines carrying each.
WITH d AS (SELECT DISTINCT line_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT line_id, category_1 AS category FROM d UNION SELECT line_id, category_2 FROM d
      UNION SELECT line_id, category_3 FROM d)
SELECT CAST(category AS INTEGER) AS category, COUNT(*) AS n_lines FROM c WHERE category IS NOT NULL GROUP BY category
