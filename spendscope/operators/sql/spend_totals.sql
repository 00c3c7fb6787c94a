SELECT
    CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS total_spend,
    CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS total_quantity,
    COUNT(DISTINCT product_id) AS total_skus,
    COUNT(DISTINCT purchase_order_id) AS total_pos,
    COUNT(DISTINCT supplier_id) AS active_suppliers
FROM lines
