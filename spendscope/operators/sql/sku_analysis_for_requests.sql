WITH g AS (
    SELECT purchasing_group AS department, product_id, description, supplier_id,
           CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS q,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avgp,
           SUM(unit_price) AS paid, COUNT(unit_price) AS n
    FROM lines
    WHERE purchasing_group IS NOT NULL AND product_id IS NOT NULL AND description IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
b AS (SELECT product_id, CAST(MIN(unit_price) AS DOUBLE) AS bp, MIN(unit_price) AS lowest FROM lines WHERE product_id IS NOT NULL GROUP BY product_id),
analysis AS (
    SELECT department, g.product_id, description, supplier_id, q AS quantity_purchased, avgp AS avg_price_paid,
           bp AS best_available_price, CAST(paid - lowest * n AS DOUBLE) / NULLIF(n, 0) * q AS cost_above_best_price
    FROM g JOIN b ON g.product_id = b.product_id
)
,
requests AS (
    SELECT request_id, COALESCE(departments, []) AS d, COALESCE(suppliers, []) AS s,
           CAST(COALESCE(cost_threshold, 0) AS DOUBLE) AS t
    FROM view_requests
)
SELECT r.request_id, COUNT(a.department) AS record_count, CAST(COALESCE(SUM(a.cost_above_best_price), 0) AS DOUBLE) AS total_cost
FROM requests r LEFT JOIN analysis a ON (
    CASE WHEN len(r.d) = 0 AND len(r.s) = 0 AND r.t = 0 THEN TRUE
         ELSE (len(r.d) = 0 OR list_contains(r.d, a.department))
              AND (len(r.s) = 0 OR list_contains(r.s, a.supplier_id))
              AND a.cost_above_best_price >= r.t
    END)
GROUP BY r.request_id ORDER BY r.request_id
