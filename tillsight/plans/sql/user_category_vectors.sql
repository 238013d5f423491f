-- Dense 20-entry category count vector per user.
WITH d AS (SELECT DISTINCT line_id, user_id, category_1, category_2, category_3 FROM purchase_log),
u AS (SELECT DISTINCT user_id FROM d),
c AS (SELECT user_id, category_1 AS category FROM d UNION ALL SELECT user_id, category_2 FROM d
      UNION ALL SELECT user_id, category_3 FROM d),
n AS (SELECT user_id, category, COUNT(*) AS n FROM c WHERE category IS NOT NULL GROUP BY ALL),
g AS (SELECT u.user_id, k.k FROM u CROSS JOIN range(1, 21) AS k(k))
SELECT g.user_id, list(CAST(COALESCE(n.n, 0) AS DOUBLE) ORDER BY g.k) AS features
FROM g LEFT JOIN n ON n.user_id = g.user_id AND n.category = g.k GROUP BY g.user_id
