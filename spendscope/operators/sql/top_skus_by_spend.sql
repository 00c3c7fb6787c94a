SELECT product_id, description, CAST(net AS DOUBLE) AS net_value, CAST(qty AS DOUBLE) AS quantity FROM (
    SELECT product_id, description, COALESCE(SUM(net_value), 0) AS net, COALESCE(SUM(quantity), 0) AS qty
    FROM lines WHERE product_id IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
) ORDER BY net DESC, product_id, description LIMIT 10
