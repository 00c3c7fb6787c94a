WITH o AS (
    SELECT purchase_order_id, COALESCE(SUM(net_value), 0) AS v, COUNT(*) AS n
    FROM lines WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id
)
SELECT AVG(CAST(v AS DOUBLE)) AS avg_po_value, AVG(CAST(n AS DOUBLE)) AS avg_line_items FROM o
