WITH ranked AS (
    SELECT product_id, supplier_id, unit_price,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_price, feed_file, feed_pos, item_pos) AS rn
    FROM lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
)
SELECT product_id, supplier_id AS recommended_supplier, CAST(unit_price AS DOUBLE) AS best_price
FROM ranked WHERE rn = 1
