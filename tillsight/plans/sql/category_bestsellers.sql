-- Top 3 products per category by lines, ties by id descending.
WITH d AS (SELECT DISTINCT line_id, product_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT line_id, product_id, category_1 AS category FROM d UNION SELECT line_id, product_id, category_2 FROM d
      UNION SELECT line_id, product_id, category_3 FROM d),
n AS (SELECT category, product_id, COUNT(*) AS n FROM c WHERE category IS NOT NULL GROUP BY category, product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY n DESC, product_id DESC) AS rank FROM n)
SELECT CAST(category AS INTEGER) AS category, CAST(rank AS INTEGER) AS rank, product_id, n FROM r WHERE rank <= 3
