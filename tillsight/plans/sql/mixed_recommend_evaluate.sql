-- Mixed recommender scored by product hits.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, list_sort(list_distinct(list(CAST(c AS INTEGER)))) AS categories,
        array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
pop AS (SELECT product_id, COUNT(*) AS popularity FROM d GROUP BY product_id),
rk AS (SELECT signature, ROW_NUMBER() OVER (PARTITION BY signature ORDER BY popularity DESC, product_id DESC) AS rank,
       product_id, popularity, COUNT(*) OVER (PARTITION BY signature) AS n_products FROM sig JOIN pop USING (product_id)),
sizes AS (SELECT DISTINCT signature, n_products FROM rk),
bi AS (SELECT DISTINCT user_id, order_id, product_id FROM o),
us AS (SELECT user_id, signature, COUNT(*) AS n FROM bi JOIN sig USING (product_id) GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM d),
mw_pref AS (SELECT ow.user_id, s.signature, COALESCE(cn.n, 0) AS n,
  ROW_NUMBER() OVER (PARTITION BY ow.user_id ORDER BY COALESCE(cn.n, 0) DESC, s.signature) AS pref
  FROM users ow CROSS JOIN sizes s LEFT JOIN us cn ON cn.user_id IS NOT DISTINCT FROM ow.user_id AND cn.signature = s.signature),
mw_cap AS (SELECT p.*, LEAST(z.n_products, 6) AS cap FROM mw_pref p JOIN sizes z USING (signature)),
mw_walk AS (SELECT *, GREATEST(0, LEAST(cap, 36 - COALESCE(SUM(cap) OVER (PARTITION BY user_id ORDER BY pref
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS take FROM mw_cap),
mh AS (SELECT *, take // 2 AS half FROM mw_walk WHERE take // 2 > 0),
mpop AS (SELECT h.user_id, h.pref, 1 AS part, r.rank AS r, r.product_id FROM mh h JOIN rk r ON r.signature = h.signature AND r.rank <= h.half),
mrnd AS (SELECT user_id, pref, 0 AS part, r, product_id FROM (
  SELECT h.user_id, h.pref, h.half, r.product_id, ROW_NUMBER() OVER (PARTITION BY h.user_id, h.signature
    ORDER BY md5('191:' || h.user_id || ':' || h.signature || ':' || r.product_id)) AS r
  FROM mh h JOIN rk r ON r.signature = h.signature) WHERE r <= half),
rmix AS (SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY pref, part, r) AS position, product_id,
  CASE WHEN part = 0 THEN 'random' ELSE 'popular' END AS source FROM (SELECT * FROM mrnd UNION ALL SELECT * FROM mpop)),
hd AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
hf AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM hd),
ho AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM hf),
hb AS (SELECT DISTINCT user_id, order_id, product_id FROM ho WHERE product_id IN (SELECT product_id FROM d)),
hbo AS (SELECT DISTINCT user_id, order_id FROM hb),
hits AS (SELECT hbo.user_id, hbo.order_id, EXISTS (SELECT 1 FROM hb JOIN rmix r ON r.user_id = hb.user_id
  AND r.product_id = hb.product_id WHERE hb.order_id = hbo.order_id) AS hit FROM hbo)
SELECT (SELECT COUNT(DISTINCT user_id) FROM rmix) AS n_users, COUNT(*) FILTER (WHERE hit) AS n_hits,
  COUNT(*) AS n_baskets, CAST(COUNT(*) FILTER (WHERE hit) AS DOUBLE) / NULLIF(COUNT(*), 0) AS hit_rate FROM hits
