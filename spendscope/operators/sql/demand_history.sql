WITH observed AS (
    SELECT product_id, CAST(date_trunc('month', created_date) AS DATE) AS m, COALESCE(SUM(quantity), 0) AS q
    FROM lines WHERE product_id IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT product_id, MIN(m) AS lo, MAX(m) AS hi FROM observed GROUP BY 1),
grid AS (
    SELECT product_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM spans
),
history AS (
    SELECT g.product_id, last_day(g.m) AS created_date, CAST(COALESCE(o.q, 0) AS DOUBLE) AS quantity
    FROM grid g LEFT JOIN observed o ON g.product_id = o.product_id AND g.m = o.m
)
SELECT * FROM history ORDER BY product_id, created_date
