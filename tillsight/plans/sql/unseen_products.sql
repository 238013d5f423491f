-- Hold-out products absent from training, with their distinct lines.
SELECT product_id, COUNT(DISTINCT line_id) AS n_lines FROM holdout_log
WHERE product_id NOT IN (SELECT product_id FROM purchase_log) GROUP BY product_id
