-- One row per (user, product, profile) with the union of its categories.
WITH d AS (SELECT DISTINCT * FROM purchase_log)
SELECT user_id, product_id, gender, age, occupation, marital_status, stay_years, city_category,
       list_sort(list_distinct(flatten(list(list_filter([category_1, category_2, category_3], lambda x: x IS NOT NULL))))) AS categories
FROM d GROUP BY ALL
