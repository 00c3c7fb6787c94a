-- The last line of an earlier date, found by an as-of join over the last line of each date.
WITH priced AS (
    SELECT * FROM lines WHERE product_id IS NOT NULL AND created_date IS NOT NULL AND unit_price IS NOT NULL
),
dates AS (
    SELECT product_id, created_date,
           MAX(ROW(feed_file, feed_pos, item_pos, unit_price, supplier_id)::STRUCT(f VARCHAR, p BIGINT, i INT, price DECIMAL(18,4), s VARCHAR)) AS own
    FROM priced GROUP BY 1, 2
)
SELECT l.purchase_order_id, l.supplier_id, l.product_id, l.created_date, l.quantity, l.unit_price,
       d.own.price AS previous_price, d.own.s AS previous_supplier_id, d.created_date AS previous_date,
       CAST((l.unit_price - d.own.price) * l.quantity AS DOUBLE) AS extra_cost, l.feed_file, l.feed_pos, l.item_pos
FROM priced l ASOF LEFT JOIN dates d ON l.product_id = d.product_id AND l.created_date > d.created_date
