WITH docs AS (
    SELECT feed_file, feed_pos, ANY_VALUE(purchase_order_id) AS purchase_order_id, ANY_VALUE(created_date) AS created_date,
           ANY_VALUE(landed_at) AS landed_at, COALESCE(SUM(net_value), 0) AS v, ANY_VALUE(copies) AS copies
    FROM (
        SELECT l.feed_file, l.feed_pos, l.purchase_order_id, l.created_date, d.landed_at, l.net_value, d.copies
        FROM (SELECT DISTINCT * FROM lines) l
        JOIN (SELECT feed_file, feed_pos, ANY_VALUE(landed_at) AS landed_at, COUNT(*) AS copies FROM documents GROUP BY 1, 2) d
          ON l.feed_file = d.feed_file AND l.feed_pos = d.feed_pos
    ) GROUP BY 1, 2
),
empty_docs AS (
    SELECT feed_file, feed_pos, purchase_order_id, created_date, landed_at, 0 AS v, 1 AS copies
    FROM documents WHERE items IS NULL OR len(items) = 0
),
typed_empty AS (
    SELECT e.feed_file, e.feed_pos, e.purchase_order_id,
           CAST(CASE WHEN length(trim(e.created_date)) > 10
                     THEN regexp_replace(trim(e.created_date), '(Z|[+-]\d{2}(:?\d{2})?)$', '') ELSE trim(e.created_date) END AS TIMESTAMP) AS created_date,
           e.landed_at, e.v, e.copies
    FROM empty_docs e WHERE e.created_date IS NOT NULL AND trim(e.created_date) <> ''
),
all_docs AS (
    SELECT feed_file, feed_pos, purchase_order_id, created_date, landed_at, v, copies FROM docs
    UNION ALL SELECT * FROM typed_empty
)
SELECT purchase_order_id, feed_file, feed_pos, created_date, landed_at,
       CAST(date_diff('day', CAST(created_date AS DATE), CAST(landed_at AS DATE)) AS BIGINT) AS lag_days,
       strftime(created_date, '%Y-%m') AS month, CAST(v AS DOUBLE) AS net_value
FROM all_docs, range(copies)
WHERE created_date IS NOT NULL
  AND date_diff('day', CAST(created_date AS DATE), CAST(landed_at AS DATE)) >= 20
ORDER BY lag_days DESC, feed_file, feed_pos
