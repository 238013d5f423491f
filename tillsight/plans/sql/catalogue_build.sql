-- Ranked catalogue with each signature's product count.
WITH d AS (SELECT DISTINCT line_id, product_id, category_1, category_2, category_3 FROM purchase_log),
c AS (SELECT product_id, category_1 AS c FROM d UNION ALL SELECT product_id, category_2 FROM d
      UNION ALL SELECT product_id, category_3 FROM d),
s AS (SELECT product_id, array_to_string(list_sort(list_distinct(list(c))), ',') AS signature
      FROM c WHERE c IS NOT NULL GROUP BY product_id),
p AS (SELECT product_id, COUNT(*) AS popularity FROM d GROUP BY product_id)
SELECT signature,
       CAST(ROW_NUMBER() OVER (PARTITION BY signature ORDER BY popularity DESC, product_id DESC) AS INTEGER) AS rank,
       product_id, popularity, COUNT(*) OVER (PARTITION BY signature) AS n_products
FROM s JOIN p USING (product_id)
