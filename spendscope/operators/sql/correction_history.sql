WITH v AS (
    SELECT purchase_order_id, feed_file, feed_pos, landed_at, status, items
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY feed_file, feed_pos) AS copy FROM documents)
    WHERE copy = 1 AND purchase_order_id IS NOT NULL
),
n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_order_id ORDER BY landed_at, feed_file, feed_pos) AS version,
           COUNT(*) OVER (PARTITION BY purchase_order_id) AS versions,
           LAG(status) OVER (PARTITION BY purchase_order_id ORDER BY landed_at, feed_file, feed_pos) AS previous_status,
           LAG(items) OVER (PARTITION BY purchase_order_id ORDER BY landed_at, feed_file, feed_pos) AS previous_items
    FROM v
)
SELECT purchase_order_id, version, versions, feed_file, feed_pos, landed_at, status, previous_status,
       CASE WHEN version > 1 THEN status IS DISTINCT FROM previous_status END AS status_changed,
       CASE WHEN version > 1 THEN items IS DISTINCT FROM previous_items END AS items_changed
FROM n WHERE versions > 1 ORDER BY purchase_order_id, version
