-- Distinct (user, demographics) tuples, values as stored.
SELECT DISTINCT user_id, gender, age, occupation, marital_status, stay_years, city_category FROM purchase_log
