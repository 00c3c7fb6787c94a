WITH s AS (
    SELECT supplier_id, COALESCE(SUM(net_value), 0) AS v FROM lines WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
total AS (SELECT COALESCE(SUM(net_value), 0) AS total FROM lines)
SELECT
    supplier_id,
    CAST(v AS DOUBLE) AS net_value,
    CASE WHEN total > 0 THEN CAST(v AS DOUBLE) * 100 / CAST(total AS DOUBLE) END AS spend_pct
FROM s, total
ORDER BY v DESC, supplier_id
