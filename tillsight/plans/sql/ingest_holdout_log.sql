-- Valid distinct hold-out lines with gender trimmed and upper-cased.
WITH d AS (SELECT DISTINCT * FROM holdout_log)
SELECT line_id, logged_at, user_id, product_id, upper(trim(gender, ' ')) AS gender, age, occupation, city_category,
       stay_years, marital_status, category_1, category_2, category_3
FROM d
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  AND (gender IS NULL OR upper(trim(gender, ' ')) IN ('F', 'M'))
  AND (age IS NULL OR age IN ('0-17', '18-25', '26-35', '36-45', '46-50', '51-55', '55+'))
  AND (occupation IS NULL OR occupation BETWEEN 0 AND 20)
  AND (city_category IS NULL OR city_category IN ('A', 'B', 'C'))
  AND (stay_years IS NULL OR stay_years IN ('0', '1', '2', '3', '4+'))
  AND (marital_status IS NULL OR marital_status IN (0, 1))
  AND (category_1 IS NULL OR category_1 BETWEEN 1 AND 20)
  AND (category_2 IS NULL OR category_2 BETWEEN 1 AND 20)
  AND (category_3 IS NULL OR category_3 BETWEEN 1 AND 20)
