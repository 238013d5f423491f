-- New users get the list of the finest demographic cohort that has members in training; hits by grain.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
pop AS (SELECT product_id, COUNT(*) AS popularity FROM d GROUP BY product_id),
rk AS (SELECT signature, ROW_NUMBER() OVER (PARTITION BY signature ORDER BY popularity DESC, product_id DESC) AS rank,
       product_id, COUNT(*) OVER (PARTITION BY signature) AS n_products FROM sig JOIN pop USING (product_id)),
sizes AS (SELECT DISTINCT signature, n_products FROM rk),
us AS (SELECT user_id, signature, COUNT(*) AS n FROM (SELECT DISTINCT user_id, order_id, product_id FROM o)
       JOIN sig USING (product_id) GROUP BY ALL),
grains AS (SELECT UNNEST([0, 3, 4, 5, 6]) AS grain),
first AS (SELECT user_id, arg_min_null(gender, line_id) AS gender, arg_min_null(age, line_id) AS age,
  arg_min_null(occupation, line_id) AS occupation, arg_min_null(marital_status, line_id) AS marital_status,
  arg_min_null(stay_years, line_id) AS stay_years, arg_min_null(city_category, line_id) AS city_category
  FROM holdout_log WHERE user_id NOT IN (SELECT user_id FROM d) GROUP BY user_id),
everyone AS (SELECT true AS is_new, user_id, gender, age, occupation, marital_status, stay_years, city_category FROM first
  UNION SELECT false, user_id, gender, age, occupation, marital_status, stay_years, city_category FROM d),
cohorts AS (SELECT DISTINCT is_new, user_id, grain, CAST({'a': grain, 'b': CASE WHEN grain > 0 THEN gender END,
  'c': CASE WHEN grain > 0 THEN age END, 'd': CASE WHEN grain > 0 THEN occupation END,
  'e': CASE WHEN grain > 3 THEN marital_status END, 'f': CASE WHEN grain > 4 THEN stay_years END,
  'g': CASE WHEN grain > 5 THEN city_category END} AS VARCHAR) AS cohort FROM everyone CROSS JOIN grains),
pick AS (SELECT user_id, MAX(grain) AS grain, arg_max(cohort, grain) AS cohort FROM cohorts
  WHERE is_new AND (grain = 0 OR cohort IN (SELECT cohort FROM cohorts WHERE NOT is_new)) GROUP BY user_id),
cc AS (SELECT cohort, signature, SUM(n) AS n FROM us JOIN (SELECT user_id, cohort FROM cohorts WHERE NOT is_new) USING (user_id) GROUP BY ALL),
pref AS (SELECT w.cohort, s.signature, LEAST(s.n_products, 6) AS cap,
  ROW_NUMBER() OVER (PARTITION BY w.cohort ORDER BY COALESCE(cc.n, 0) DESC, s.signature) AS pref
  FROM (SELECT DISTINCT cohort FROM pick) w CROSS JOIN sizes s LEFT JOIN cc ON cc.cohort = w.cohort AND cc.signature = s.signature),
walk AS (SELECT *, GREATEST(0, LEAST(cap, 36 - COALESCE(SUM(cap) OVER (PARTITION BY cohort ORDER BY pref
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS take FROM pref),
recs AS (SELECT DISTINCT user_id, product_id FROM pick JOIN walk USING (cohort) JOIN rk USING (signature) WHERE rank <= take),
hd AS (SELECT DISTINCT line_id, user_id, product_id FROM holdout_log),
hf AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM hd),
ho AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM hf),
hb AS (SELECT DISTINCT user_id, order_id, product_id FROM ho WHERE product_id IN (SELECT product_id FROM d)),
hits AS (SELECT hb.user_id, order_id, MAX(CASE WHEN recs.product_id IS NULL THEN 0 ELSE 1 END) AS hit
  FROM hb LEFT JOIN recs ON recs.user_id = hb.user_id AND recs.product_id = hb.product_id GROUP BY hb.user_id, order_id)
SELECT CAST(grain AS INTEGER) AS grain, COUNT(DISTINCT pick.user_id) AS n_users, COUNT(order_id) AS n_baskets,
  CAST(COALESCE(SUM(hit), 0) AS BIGINT) AS n_hits, SUM(hit)::DOUBLE / NULLIF(COUNT(order_id), 0) AS hit_rate
FROM pick LEFT JOIN hits USING (user_id) GROUP BY grain
