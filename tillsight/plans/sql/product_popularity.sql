-- Distinct lines per product.
SELECT product_id, COUNT(DISTINCT line_id) AS popularity FROM purchase_log GROUP BY product_id
