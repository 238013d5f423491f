-- Each product's ascending category set and its text key.
WITH d AS (SELECT DISTINCT line_id, product_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
      UNION ALL SELECT product_id, category_3 FROM d)
SELECT product_id, list_sort(list_distinct(list(CAST(c AS INTEGER)))) AS categories,
       array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
FROM c WHERE c IS NOT NULL GROUP BY product_id
