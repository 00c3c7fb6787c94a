WITH summary AS (
    SELECT product_id, description,
           COALESCE(SUM(quantity), 0) AS qty, COALESCE(SUM(net_value), 0) AS net,
           CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_unit_price,
           COUNT(DISTINCT strftime(created_date, '%Y-%m')) AS purchase_frequency_months,
           COUNT(DISTINCT supplier_id) AS supplier_count
    FROM lines WHERE product_id IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2
),
pareto AS (
    SELECT *, SUM(net) OVER (ORDER BY net DESC, product_id, description ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           SUM(net) OVER () AS total
    FROM summary
),
ranked AS (
    SELECT product_id, description, CAST(qty AS DOUBLE) AS total_quantity, CAST(net AS DOUBLE) AS total_net_value,
           avg_unit_price, purchase_frequency_months, supplier_count,
           CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) * 100 / CAST(total AS DOUBLE) END AS cum_spend_pct,
           CASE WHEN total > 0 THEN running * 100 <= total * 80 WHEN total < 0 THEN running * 100 >= total * 80 ELSE FALSE END AS in_head,
           net
    FROM pareto
)
SELECT product_id, description, total_quantity, total_net_value, avg_unit_price, purchase_frequency_months, supplier_count, cum_spend_pct
FROM ranked WHERE purchase_frequency_months >= 3 AND supplier_count > 1 AND in_head
ORDER BY net DESC, product_id, description
