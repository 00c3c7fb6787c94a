SELECT purchase_order_id, CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS po_value, COUNT(*) AS line_items
FROM lines WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id
