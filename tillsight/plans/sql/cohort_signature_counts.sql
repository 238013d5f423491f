-- Members' summed signature counts per cohort (null a value).
WITH d AS (SELECT DISTINCT * FROM purchase_log),
f AS (SELECT *, CASE WHEN LAG(user_id) OVER (ORDER BY line_id) = user_id THEN 0 ELSE 1 END AS c FROM d),
o AS (SELECT *, SUM(c) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS order_id FROM f),
bi AS (SELECT DISTINCT user_id, order_id, product_id FROM o),
cats AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
         UNION ALL SELECT product_id, category_3 FROM d),
sig AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
        FROM cats WHERE c IS NOT NULL GROUP BY product_id),
us AS (SELECT user_id, signature, COUNT(*) AS n FROM bi JOIN sig USING (product_id) GROUP BY ALL),
m AS (SELECT DISTINCT user_id, gender, age, occupation, marital_status, stay_years, city_category FROM d)
SELECT gender, age, occupation, marital_status, stay_years, city_category, signature, CAST(SUM(n) AS BIGINT) AS n
FROM us JOIN m USING (user_id) GROUP BY ALL
