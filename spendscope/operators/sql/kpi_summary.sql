WITH t AS (
    SELECT
        CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS total_spend,
        CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS total_quantity,
        COUNT(DISTINCT product_id) AS total_skus,
        COUNT(DISTINCT purchase_order_id) AS total_pos,
        COUNT(DISTINCT supplier_id) AS active_suppliers,
        COALESCE(SUM(net_value), 0) AS total_exact
    FROM lines
),
best AS (SELECT product_id, MIN(unit_price) AS min_price FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
sav AS (
    SELECT CAST(COALESCE(SUM((l.unit_price - b.min_price) * l.quantity), 0) AS DOUBLE) AS potential_savings
    FROM lines l JOIN best b ON l.product_id = b.product_id
),
c AS (SELECT product_id, COUNT(DISTINCT supplier_id) AS n FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
frag AS (
    SELECT
        COUNT(*) FILTER (WHERE n > 1) AS fragmented_skus,
        COUNT(*) FILTER (WHERE n = 1) AS single_sourced_skus,
        COALESCE(CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS fragmentation_rate
    FROM c
),
s AS (SELECT supplier_id, COALESCE(SUM(net_value), 0) AS v FROM lines WHERE supplier_id IS NOT NULL GROUP BY supplier_id),
top AS (SELECT COALESCE(SUM(v), 0) AS top FROM (SELECT v FROM s ORDER BY v DESC LIMIT 5)),
o AS (
    SELECT purchase_order_id, COALESCE(SUM(net_value), 0) AS v, COUNT(*) AS n,
           BOOL_OR(COALESCE(status = 'Pending', FALSE)) AS pending
    FROM lines WHERE purchase_order_id IS NOT NULL GROUP BY purchase_order_id
),
os AS (
    SELECT AVG(CAST(v AS DOUBLE)) AS avg_po_value, AVG(CAST(n AS DOUBLE)) AS avg_line_items,
           COUNT(*) FILTER (WHERE pending) AS pending_pos,
           COALESCE(CAST(COUNT(*) FILTER (WHERE pending) AS DOUBLE) * 100 / NULLIF(COUNT(*), 0), 0) AS pending_rate_pct
    FROM o
)
SELECT
    total_spend, total_quantity, total_skus, total_pos, active_suppliers, potential_savings,
    fragmented_skus, single_sourced_skus, fragmentation_rate, fragmentation_rate * 100 AS fragmentation_rate_pct,
    CAST(top AS DOUBLE) AS top_spend,
    CASE WHEN total_exact > 0 THEN CAST(top AS DOUBLE) * 100 / CAST(total_exact AS DOUBLE) ELSE 0.0 END AS top_spend_pct,
    avg_po_value, avg_line_items, pending_pos, pending_rate_pct
FROM t, sav, frag, top, os
