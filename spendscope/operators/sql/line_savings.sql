WITH best AS (SELECT product_id, MIN(unit_price) AS m FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.*, CAST(b.m AS DOUBLE) AS min_price, CAST((l.unit_price - b.m) * l.quantity AS DOUBLE) AS potential_saving
FROM lines l JOIN best b ON l.product_id = b.product_id
