SELECT product_id, COUNT(DISTINCT supplier_id) AS supplier_count
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
