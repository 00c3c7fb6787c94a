SELECT product_id, supplier_id, strftime(created_date, '%Y-%m') AS month, COUNT(*) AS lines,
       CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS mean_price,
       CAST(MIN(unit_price) AS DOUBLE) AS min_price, CAST(MAX(unit_price) AS DOUBLE) AS max_price,
       CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines
WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
