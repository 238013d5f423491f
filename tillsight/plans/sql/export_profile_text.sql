-- Baskets as signatures, sales per category and product, category counts of users, signature counts of cohorts.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, CAST(SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS order_id FROM f),
slots AS (SELECT user_id, product_id, UNNEST([category_1, category_2, category_3]) AS c FROM d),
sig AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature FROM slots WHERE c IS NOT NULL GROUP BY product_id),
bi AS (SELECT DISTINCT user_id, order_id, product_id FROM o),
cp AS (SELECT c, product_id, COUNT(*) AS n FROM slots WHERE c IS NOT NULL GROUP BY c, product_id),
uc AS (SELECT u.user_id, g.c, COUNT(slots.c) AS n FROM (SELECT DISTINCT user_id FROM d) u CROSS JOIN (SELECT UNNEST(range(1, 21)) AS c) g
  LEFT JOIN slots ON slots.user_id = u.user_id AND slots.c = g.c GROUP BY u.user_id, g.c),
us AS (SELECT user_id, signature, COUNT(*) AS n FROM bi JOIN sig USING (product_id) GROUP BY ALL),
mem AS (SELECT DISTINCT user_id, gender, age, occupation, marital_status, stay_years, city_category FROM d),
cs AS (SELECT concat(gender, ',', age, ',', occupation, ',', marital_status, ',', stay_years, ',', city_category) AS k, signature,
  CAST(SUM(n) AS BIGINT) AS n FROM us JOIN mem USING (user_id) GROUP BY gender, age, occupation, marital_status, stay_years, city_category, signature)
SELECT 'signature_baskets' AS layout, concat(user_id, ';', order_id, ';', string_agg(signature, ';' ORDER BY product_id)) AS line
FROM bi JOIN sig USING (product_id) GROUP BY user_id, order_id
UNION ALL SELECT 'category_products', concat(c, ';', string_agg(concat(product_id, ':', n), ',' ORDER BY product_id)) FROM cp GROUP BY c
UNION ALL SELECT 'user_categories', concat(user_id, ';', string_agg(concat(c, ':', n), ',' ORDER BY c)) FROM uc GROUP BY user_id
UNION ALL SELECT 'cohort_signatures', concat(k, ';', string_agg(concat(signature, ':', n), ';' ORDER BY signature)) FROM cs GROUP BY k
