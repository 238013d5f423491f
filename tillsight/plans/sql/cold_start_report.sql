-- Distinct users and products on both sides and those unseen in training.
SELECT
  (SELECT COUNT(DISTINCT user_id) FROM purchase_log) AS train_users,
  (SELECT COUNT(DISTINCT product_id) FROM purchase_log) AS train_products,
  (SELECT COUNT(DISTINCT user_id) FROM holdout_log) AS test_users,
  (SELECT COUNT(DISTINCT product_id) FROM holdout_log) AS test_products,
  (SELECT COUNT(DISTINCT user_id) FROM holdout_log WHERE user_id NOT IN (SELECT user_id FROM purchase_log)) AS unseen_users,
  (SELECT COUNT(DISTINCT product_id) FROM holdout_log WHERE product_id NOT IN (SELECT product_id FROM purchase_log)) AS unseen_products,
  (SELECT COUNT(DISTINCT line_id) FROM holdout_log WHERE product_id NOT IN (SELECT product_id FROM purchase_log)) AS unseen_product_lines
