WITH items AS (
    SELECT purchase_order_id, received_at, UNNEST(items) AS item FROM shipments WHERE received_at IS NOT NULL
),
arrived AS (
    SELECT purchase_order_id, item.product_id AS product_id, SUM(item.quantity) AS quantity, MAX(received_at) AS last_at FROM items GROUP BY 1, 2
),
ordered AS (
    SELECT purchase_order_id, product_id, ANY_VALUE(status) AS status, COALESCE(SUM(quantity), 0) AS quantity
    FROM lines WHERE purchase_order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
)
SELECT o.purchase_order_id, o.product_id, o.status, CAST(o.quantity AS DOUBLE) AS ordered_quantity,
       CAST(COALESCE(a.quantity, 0) AS DOUBLE) AS received_quantity,
       GREATEST(CAST(o.quantity AS DOUBLE) - COALESCE(a.quantity, 0), 0) AS open_quantity, a.last_at AS last_received_at
FROM ordered o LEFT JOIN arrived a ON o.purchase_order_id = a.purchase_order_id AND o.product_id = a.product_id
