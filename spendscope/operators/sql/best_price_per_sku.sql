SELECT product_id, CAST(MIN(unit_price) AS DOUBLE) AS best_available_price
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
