WITH o AS (
    SELECT purchase_order_id, BOOL_OR(COALESCE(status = 'Pending', FALSE)) AS pending
    FROM lines WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id
)
SELECT
    COUNT(*) FILTER (WHERE pending) AS pending_pos,
    COALESCE(CAST(COUNT(*) FILTER (WHERE pending) AS DOUBLE) * 100 / NULLIF(COUNT(*), 0), 0) AS pending_rate_pct
FROM o
