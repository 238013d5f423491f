-- Age code standardised over distinct (user, age code) pairs.
WITH p AS (
  SELECT DISTINCT user_id,
    CAST(CASE age WHEN '0-17' THEN 17 WHEN '18-25' THEN 25 WHEN '26-35' THEN 35 WHEN '36-45' THEN 45
         WHEN '46-50' THEN 50 WHEN '51-55' THEN 55 WHEN '55+' THEN 60 END AS INTEGER) AS age_code
  FROM purchase_log
), s AS (SELECT AVG(age_code) AS m, STDDEV_SAMP(age_code) AS sd FROM p WHERE age_code IS NOT NULL)
SELECT user_id, age_code,
       CASE WHEN age_code IS NOT NULL AND sd IS NOT NULL AND sd <> 0 THEN (age_code - m) / sd END AS age_z
FROM p, s
