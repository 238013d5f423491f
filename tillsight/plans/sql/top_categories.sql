-- Each user's top 6 categories over all 20, zeros included.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
users AS (SELECT DISTINCT user_id FROM d),
uc AS (SELECT user_id, category, COUNT(*) AS n FROM (
  SELECT user_id, category_1 AS category FROM d UNION ALL SELECT user_id, category_2 FROM d
  UNION ALL SELECT user_id, category_3 FROM d) WHERE category IS NOT NULL GROUP BY ALL),
tc_all AS (SELECT u.user_id, k.k AS category, COALESCE(uc.n, 0) AS n_lines,
  ROW_NUMBER() OVER (PARTITION BY u.user_id ORDER BY COALESCE(uc.n, 0) DESC, k.k) AS position
  FROM users u CROSS JOIN range(1, 21) AS k(k) LEFT JOIN uc ON uc.user_id = u.user_id AND uc.category = k.k),
tc AS (SELECT user_id, position, category, n_lines FROM tc_all WHERE position <= 6)
SELECT * FROM tc
