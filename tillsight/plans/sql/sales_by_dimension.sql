-- Revenue and lines per value of each demographic dimension, null a value.
WITH d AS (SELECT DISTINCT * FROM purchase_log),
u AS (
  SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS value, purchase FROM d
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), purchase FROM d
  UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR), purchase FROM d
  UNION ALL SELECT 'marital_status', CAST(marital_status AS VARCHAR), purchase FROM d
  UNION ALL SELECT 'city_category', CAST(city_category AS VARCHAR), purchase FROM d
  UNION ALL SELECT 'stay_years', CAST(stay_years AS VARCHAR), purchase FROM d
)
SELECT dimension, value, CAST(COALESCE(SUM(purchase), 0) AS BIGINT) AS revenue, COUNT(*) AS n_items
FROM u GROUP BY dimension, value
