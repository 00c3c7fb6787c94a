WITH placed AS (
    SELECT s.*, d.supplier_id, d.status, CAST(substr(trim(NULLIF(d.created_date, '')), 1, 10) AS DATE) AS created_on,
           (SELECT MAX(received_at) FROM shipments) AS as_of
    FROM shipments s JOIN documents d ON s.purchase_order_id = d.purchase_order_id
    WHERE d.supplier_id IS NOT NULL AND NOT (s.received_at IS NULL AND d.status IS NOT DISTINCT FROM 'Cancelled')
),
judged AS (
    SELECT *, promised_at IS NOT NULL AND (received_at IS NOT NULL OR promised_at < as_of) AS due FROM placed
)
SELECT supplier_id, COUNT(*) AS shipment_count,
       AVG(CASE WHEN received_at IS NOT NULL THEN CAST(received_at AS DATE) - created_on END) AS mean_lead_days,
       COUNT(*) FILTER (due) AS due_count,
       100.0 * COUNT(*) FILTER (due AND received_at <= promised_at) / NULLIF(COUNT(*) FILTER (due), 0) AS on_time_pct
FROM judged GROUP BY supplier_id
