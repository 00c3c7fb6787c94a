-- Every landed document.
SELECT purchase_order_id, created_date, status, supplier_id, plant, purchasing_group, items, feed_file, feed_pos, landed_at
FROM purchase_orders
