WITH top AS (
    SELECT product_id FROM (
        SELECT product_id, description, COALESCE(SUM(net_value), 0) AS net
        FROM lines WHERE product_id IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
    ) ORDER BY net DESC, product_id, description LIMIT 10
),
chosen AS (SELECT * FROM lines WHERE product_id IN (SELECT product_id FROM top)),
best AS (SELECT product_id, MIN(unit_price) AS bp FROM chosen GROUP BY product_id)
SELECT DISTINCT c.product_id, c.supplier_id, CAST(b.bp AS DOUBLE) AS best_price
FROM chosen c JOIN best b ON c.product_id = b.product_id AND c.unit_price IS NOT DISTINCT FROM b.bp
