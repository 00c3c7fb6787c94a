-- The latest landed document of each order, and every document without an order number.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_order_id ORDER BY landed_at DESC, feed_file DESC, feed_pos DESC) AS rn
    FROM (LANDED) WHERE purchase_order_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM (LANDED) WHERE purchase_order_id IS NULL
