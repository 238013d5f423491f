-- Every user's nearest seed vector, ties to the lower cluster.
WITH d AS (SELECT DISTINCT line_id, user_id, category_1, category_2, category_3 FROM purchase_log),
users AS (SELECT DISTINCT user_id FROM d),
c AS (SELECT user_id, category_1 AS k FROM d UNION ALL SELECT user_id, category_2 FROM d UNION ALL SELECT user_id, category_3 FROM d),
cnt AS (SELECT user_id, k, COUNT(*) AS n FROM c WHERE k IS NOT NULL GROUP BY ALL),
vec AS (SELECT u.user_id, g.k, CAST(COALESCE(cnt.n, 0) AS DOUBLE) AS v FROM users u CROSS JOIN range(1, 21) AS g(k)
        LEFT JOIN cnt ON cnt.user_id = u.user_id AND cnt.k = g.k),
seeds AS (SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY md5('1992:' || user_id)) - 1 AS INTEGER) AS cluster
          FROM users QUALIFY ROW_NUMBER() OVER (ORDER BY md5('1992:' || user_id)) <= 20),
sv AS (SELECT s.cluster, v.k, v.v FROM seeds s JOIN vec v USING (user_id)),
dist AS (SELECT v.user_id, sv.cluster, SUM((v.v - sv.v) * (v.v - sv.v)) AS d FROM vec v JOIN sv USING (k) GROUP BY ALL),
asg AS (SELECT user_id, cluster, d FROM dist QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY d, cluster) = 1)
SELECT user_id, cluster, d AS sq_distance FROM asg
