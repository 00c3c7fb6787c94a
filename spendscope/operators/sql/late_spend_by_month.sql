WITH dated AS (
    SELECT l.*, d.landed_at
    FROM lines l JOIN (SELECT DISTINCT feed_file, feed_pos, landed_at FROM documents) d
      ON l.feed_file = d.feed_file AND l.feed_pos = d.feed_pos
    WHERE l.created_date IS NOT NULL
),
m AS (
    SELECT strftime(created_date, '%Y-%m') AS month,
           COALESCE(SUM(net_value), 0) AS total,
           COALESCE(SUM(net_value) FILTER (WHERE date_diff('day', CAST(created_date AS DATE), CAST(landed_at AS DATE)) >= 20), 0) AS late,
           COUNT(*) FILTER (WHERE date_diff('day', CAST(created_date AS DATE), CAST(landed_at AS DATE)) >= 20) AS late_lines
    FROM dated GROUP BY 1
)
SELECT month, CAST(total AS DOUBLE) AS net_value, CAST(late AS DOUBLE) AS late_net_value, late_lines,
       CASE WHEN total > 0 THEN CAST(late AS DOUBLE) * 100 / CAST(total AS DOUBLE) END AS late_spend_pct
FROM m ORDER BY month
