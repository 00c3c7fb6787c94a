WITH best AS (SELECT product_id, MIN(unit_price) AS bp FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT DISTINCT l.product_id, l.supplier_id, CAST(b.bp AS DOUBLE) AS best_price
FROM lines l JOIN best b ON l.product_id = b.product_id AND l.unit_price IS NOT DISTINCT FROM b.bp
