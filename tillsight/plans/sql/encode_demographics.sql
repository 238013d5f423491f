-- Numeric age, gender and stay codes per distinct line.
WITH d AS (SELECT DISTINCT line_id, user_id, age, gender, stay_years FROM purchase_log)
SELECT line_id, user_id,
  CAST(CASE age WHEN '0-17' THEN 17 WHEN '18-25' THEN 25 WHEN '26-35' THEN 35 WHEN '36-45' THEN 45
       WHEN '46-50' THEN 50 WHEN '51-55' THEN 55 WHEN '55+' THEN 60 END AS INTEGER) AS age_code,
  CAST(CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender_code,
  CAST(CASE stay_years WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3' THEN 3 WHEN '4+' THEN 4 END AS INTEGER) AS stay_code
FROM d
