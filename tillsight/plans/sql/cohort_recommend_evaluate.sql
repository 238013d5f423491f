-- Cohort recommender scored by product hits.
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
mem AS (SELECT DISTINCT user_id, gender, age, occupation, marital_status, stay_years, city_category FROM d),
cc AS (SELECT gender, age, occupation, marital_status, stay_years, city_category, signature, SUM(n) AS n FROM us JOIN mem USING (user_id) GROUP BY ALL),
cur AS (SELECT user_id, arg_max_null(gender, line_id) AS gender, arg_max_null(age, line_id) AS age, arg_max_null(occupation, line_id) AS occupation, arg_max_null(marital_status, line_id) AS marital_status, arg_max_null(stay_years, line_id) AS stay_years, arg_max_null(city_category, line_id) AS city_category FROM d GROUP BY user_id),
cur_cohorts AS (SELECT DISTINCT gender, age, occupation, marital_status, stay_years, city_category FROM cur),
cw_pref AS (SELECT ow.gender, ow.age, ow.occupation, ow.marital_status, ow.stay_years, ow.city_category, s.signature, COALESCE(cn.n, 0) AS n,
  ROW_NUMBER() OVER (PARTITION BY ow.gender, ow.age, ow.occupation, ow.marital_status, ow.stay_years, ow.city_category ORDER BY COALESCE(cn.n, 0) DESC, s.signature) AS pref
  FROM cur_cohorts ow CROSS JOIN sizes s LEFT JOIN cc cn ON cn.gender IS NOT DISTINCT FROM ow.gender AND cn.age IS NOT DISTINCT FROM ow.age AND cn.occupation IS NOT DISTINCT FROM ow.occupation AND cn.marital_status IS NOT DISTINCT FROM ow.marital_status AND cn.stay_years IS NOT DISTINCT FROM ow.stay_years AND cn.city_category IS NOT DISTINCT FROM ow.city_category AND cn.signature = s.signature),
cw_cap AS (SELECT p.*, LEAST(z.n_products, 6) AS cap FROM cw_pref p JOIN sizes z USING (signature)),
cw_walk AS (SELECT *, GREATEST(0, LEAST(cap, 36 - COALESCE(SUM(cap) OVER (PARTITION BY gender, age, occupation, marital_status, stay_years, city_category ORDER BY pref
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS take FROM cw_cap),
cpick AS (SELECT w.gender, w.age, w.occupation, w.marital_status, w.stay_years, w.city_category, ROW_NUMBER() OVER (PARTITION BY w.gender, w.age, w.occupation, w.marital_status, w.stay_years, w.city_category ORDER BY w.pref, r.rank) AS position,
  r.product_id FROM cw_walk w JOIN rk r ON r.signature = w.signature AND r.rank <= w.take WHERE w.take > 0),
rcoh AS (SELECT cur.user_id, cpick.position, cpick.product_id FROM cur JOIN cpick ON cur.gender IS NOT DISTINCT FROM cpick.gender AND cur.age IS NOT DISTINCT FROM cpick.age AND cur.occupation IS NOT DISTINCT FROM cpick.occupation AND cur.marital_status IS NOT DISTINCT FROM cpick.marital_status AND cur.stay_years IS NOT DISTINCT FROM cpick.stay_years AND cur.city_category IS NOT DISTINCT FROM cpick.city_category),
hd AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
hf AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM hd),
ho AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM hf),
hb AS (SELECT DISTINCT user_id, order_id, product_id FROM ho WHERE product_id IN (SELECT product_id FROM d)),
hbo AS (SELECT DISTINCT user_id, order_id FROM hb),
hits AS (SELECT hbo.user_id, hbo.order_id, EXISTS (SELECT 1 FROM hb JOIN rcoh r ON r.user_id = hb.user_id
  AND r.product_id = hb.product_id WHERE hb.order_id = hbo.order_id) AS hit FROM hbo)
SELECT (SELECT COUNT(DISTINCT user_id) FROM rcoh) AS n_users, COUNT(*) FILTER (WHERE hit) AS n_hits,
  COUNT(*) AS n_baskets, CAST(COUNT(*) FILTER (WHERE hit) AS DOUBLE) / NULLIF(COUNT(*), 0) AS hit_rate FROM hits
