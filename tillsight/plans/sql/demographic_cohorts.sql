-- Users per six-attribute cohort, null a value.
WITH p AS (SELECT DISTINCT gender, age, occupation, marital_status, stay_years, city_category, user_id FROM purchase_log)
SELECT gender, age, occupation, marital_status, stay_years, city_category,
       list_sort(list(user_id)) AS users, COUNT(*) AS n_users
FROM p GROUP BY ALL
