SELECT * FROM (
    WITH ranked AS (
        SELECT product_id, supplier_id, unit_price,
               ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_price, feed_file, feed_pos, item_pos) AS rn
        FROM lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    ),
    best AS (SELECT product_id, supplier_id AS recommended_supplier, CAST(unit_price AS DOUBLE) AS best_price FROM ranked WHERE rn = 1),
    stats AS (
        SELECT product_id,
               CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_unit_price,
               CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS total_quantity
        FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
    )
    SELECT b.product_id, recommended_supplier, best_price, avg_unit_price, total_quantity,
           (avg_unit_price - best_price) * total_quantity AS estimated_saving
    FROM best b JOIN stats s ON b.product_id = s.product_id
) ORDER BY estimated_saving DESC, product_id LIMIT 10
