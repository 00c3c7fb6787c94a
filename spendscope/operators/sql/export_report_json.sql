WITH s AS (
    SELECT product_id, description,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS mean,
           STDDEV_SAMP(CAST(unit_price AS DOUBLE)) AS std
    FROM lines WHERE product_id IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
),
c AS (SELECT *, std / NULLIF(mean, 0) * 100 AS cv FROM s)
SELECT product_id, description, COALESCE(mean, 0) AS mean, COALESCE(std, 0) AS std, COALESCE(cv, 0) AS cv_pct
FROM c ORDER BY cv DESC NULLS LAST, product_id, description
