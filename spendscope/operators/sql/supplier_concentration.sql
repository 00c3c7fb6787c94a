WITH s AS (
    SELECT supplier_id, COALESCE(SUM(net_value), 0) AS v FROM lines WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
top AS (SELECT COALESCE(SUM(v), 0) AS top FROM (SELECT v FROM s ORDER BY v DESC LIMIT 5)),
total AS (SELECT COALESCE(SUM(net_value), 0) AS total FROM lines)
SELECT
    CAST(top AS DOUBLE) AS top_spend,
    CASE WHEN total > 0 THEN CAST(top AS DOUBLE) * 100 / CAST(total AS DOUBLE) ELSE 0.0 END AS top_spend_pct
FROM top, total
