WITH g AS (
    SELECT purchasing_group AS department, product_id, description, supplier_id,
           CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS q,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avgp
    FROM lines
    WHERE purchasing_group IS NOT NULL AND product_id IS NOT NULL AND description IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
b AS (SELECT product_id, CAST(MIN(unit_price) AS DOUBLE) AS bp FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
analysis AS (
    SELECT department, g.product_id, description, supplier_id, q AS quantity_purchased, avgp AS avg_price_paid,
           bp AS best_available_price, (avgp - bp) * q AS cost_above_best_price
    FROM g JOIN b ON g.product_id = b.product_id
)
SELECT * FROM analysis
