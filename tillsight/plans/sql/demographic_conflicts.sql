-- Users with at least two distinct demographic tuples (null a value).
WITH d AS (SELECT DISTINCT * FROM purchase_log)
SELECT user_id,
       COUNT(DISTINCT ROW(gender, age, occupation, marital_status, stay_years, city_category)) AS n_profiles,
       COUNT(*) AS n_lines
FROM d GROUP BY user_id
HAVING COUNT(DISTINCT ROW(gender, age, occupation, marital_status, stay_years, city_category)) >= 2
