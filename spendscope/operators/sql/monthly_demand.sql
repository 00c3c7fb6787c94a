WITH top AS (
    SELECT product_id FROM (
        SELECT product_id, COALESCE(SUM(quantity), 0) AS q FROM lines WHERE product_id IS NOT NULL GROUP BY 1
    ) ORDER BY q DESC, product_id LIMIT 5
)
SELECT product_id, last_day(created_date) AS created_date, CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines
WHERE created_date IS NOT NULL AND product_id IN (SELECT product_id FROM top)
GROUP BY 1, 2
