-- Products per signature.
WITH d AS (SELECT DISTINCT line_id, product_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
      UNION ALL SELECT product_id, category_3 FROM d),
s AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
      FROM c WHERE c IS NOT NULL GROUP BY product_id)
SELECT signature, list_sort(list(product_id)) AS products, COUNT(*) AS n_products FROM s GROUP BY signature
