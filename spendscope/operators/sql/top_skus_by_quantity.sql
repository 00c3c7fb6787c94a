SELECT product_id, CAST(qty AS DOUBLE) AS quantity FROM (
    SELECT product_id, COALESCE(SUM(quantity), 0) AS qty FROM lines WHERE product_id IS NOT NULL GROUP BY 1
) ORDER BY qty DESC, product_id LIMIT 5
