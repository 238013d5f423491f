-- Revenue and lines per category, a line counting fully under each filled
-- slot; shares of the exploded totals rounded half away from zero.
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, purchase, category_1, category_2, category_3
  FROM purchase_log
), exploded AS (
  SELECT category_1 AS category, purchase FROM lines WHERE category_1 IS NOT NULL
  UNION ALL SELECT category_2, purchase FROM lines WHERE category_2 IS NOT NULL
  UNION ALL SELECT category_3, purchase FROM lines WHERE category_3 IS NOT NULL
), per_cat AS (
  SELECT category, CAST(COALESCE(SUM(purchase), 0) AS BIGINT) AS revenue, COUNT(*) AS n_items
  FROM exploded GROUP BY category
)
SELECT category, revenue, n_items,
       ROUND(CAST(revenue AS DECIMAL(38,10)) * 100 / NULLIF(SUM(revenue) OVER (), 0), 2)::DOUBLE AS revenue_pct,
       ROUND(CAST(n_items AS DECIMAL(38,10)) * 100 / NULLIF(SUM(n_items) OVER (), 0), 2)::DOUBLE AS items_pct
FROM per_cat
