-- Distinct users per cohort at the four nested grains.
WITH d AS (SELECT DISTINCT * FROM purchase_log)
SELECT 3 AS grain, gender, age, occupation, NULL::INTEGER AS marital_status, NULL::VARCHAR AS stay_years,
       NULL::VARCHAR AS city_category, COUNT(DISTINCT user_id) AS n_users FROM d GROUP BY gender, age, occupation
UNION ALL
SELECT 4, gender, age, occupation, marital_status, NULL, NULL, COUNT(DISTINCT user_id) FROM d
GROUP BY gender, age, occupation, marital_status
UNION ALL
SELECT 5, gender, age, occupation, marital_status, stay_years, NULL, COUNT(DISTINCT user_id) FROM d
GROUP BY gender, age, occupation, marital_status, stay_years
UNION ALL
SELECT 6, gender, age, occupation, marital_status, stay_years, city_category, COUNT(DISTINCT user_id) FROM d
GROUP BY gender, age, occupation, marital_status, stay_years, city_category
