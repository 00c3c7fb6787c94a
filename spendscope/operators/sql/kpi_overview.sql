WITH k AS (
    SELECT
        COALESCE(SUM(net_value), 0) AS total_spend,
        COUNT(DISTINCT purchase_order_id) AS total_pos,
        COUNT(DISTINCT supplier_id) AS active_suppliers
    FROM lines
),
best AS (SELECT product_id, MIN(unit_price) AS min_price FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
sav AS (
    SELECT COALESCE(SUM((l.unit_price - b.min_price) * l.quantity), 0) AS potential_savings
    FROM lines l JOIN best b ON l.product_id = b.product_id
),
c AS (SELECT product_id, COUNT(DISTINCT supplier_id) AS n FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
frag AS (
    SELECT COUNT(*) FILTER (WHERE n > 1) AS fragmented_skus,
           COALESCE(CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) * 100 AS rate_pct
    FROM c
)
SELECT kpi AS "KPI", value AS "Value" FROM (
    SELECT 1 AS pos, 'Total Spend' AS kpi, '$' || format('{:,.2f}', CAST(total_spend AS DOUBLE)) AS value FROM k
    UNION ALL SELECT 2, 'Potential Savings', '$' || format('{:,.2f}', CAST(potential_savings AS DOUBLE)) FROM sav
    UNION ALL SELECT 3, 'Total Purchase Orders', format('{:,}', total_pos) FROM k
    UNION ALL SELECT 4, 'Total Active Suppliers', format('{:,}', active_suppliers) FROM k
    UNION ALL SELECT 5, 'Fragmented SKUs', format('{:,}', fragmented_skus) FROM frag
    UNION ALL SELECT 6, 'Fragmentation Rate (%)', format('{:,.2f}', rate_pct) || '%' FROM frag
) ORDER BY pos
