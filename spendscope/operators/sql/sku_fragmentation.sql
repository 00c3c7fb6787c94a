WITH c AS (
    SELECT product_id, COUNT(DISTINCT supplier_id) AS n FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    COUNT(*) FILTER (WHERE n > 1) AS fragmented_skus,
    COUNT(*) FILTER (WHERE n = 1) AS single_sourced_skus,
    COALESCE(CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) AS fragmentation_rate,
    COALESCE(CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0), 0) * 100 AS fragmentation_rate_pct
FROM c
