-- Hold-out users absent from training, with their distinct lines.
SELECT user_id, COUNT(DISTINCT line_id) AS n_lines FROM holdout_log
WHERE user_id NOT IN (SELECT user_id FROM purchase_log) GROUP BY user_id
