WITH best AS (
    SELECT product_id, MIN(unit_price) AS min_price FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(COALESCE(SUM((l.unit_price - b.min_price) * l.quantity), 0) AS DOUBLE) AS potential_savings
FROM lines l JOIN best b ON l.product_id = b.product_id
