-- Every unordered pair of items with more than 1,000 distinct lines.
WITH d AS (SELECT DISTINCT line_id, product_id FROM purchase_log),
fi AS (SELECT product_id AS item FROM d GROUP BY product_id HAVING COUNT(*) > 1000)
SELECT a.item AS item_a, b.item AS item_b FROM fi a JOIN fi b ON a.item < b.item
