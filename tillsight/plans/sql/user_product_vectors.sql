-- Sparse binary incidence over the ascending product domain.
WITH p AS (SELECT product_id, CAST(ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT product_id FROM purchase_log)),
n AS (SELECT CAST(COUNT(*) AS INTEGER) AS size FROM p),
up AS (SELECT DISTINCT user_id, product_id FROM purchase_log)
SELECT user_id, ANY_VALUE(n.size) AS size, list_sort(list(idx)) AS indices
FROM up JOIN p USING (product_id), n GROUP BY user_id
