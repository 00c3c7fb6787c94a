-- Typed lines of every landed document, as the line table holds them.
WITH exploded AS (
    SELECT d.*, unnest(generate_series(0, len(d.items) - 1)) AS item_pos
    FROM documents d
    WHERE len(d.items) > 0
),
raw AS (
    SELECT
        purchasing_group, plant, items[item_pos + 1] AS it, supplier_id, purchase_order_id, status,
        feed_file, feed_pos, item_pos,
        regexp_replace(created_date, '^\s+|\s+$', '', 'g') AS created_text, created_date
    FROM exploded
),
typed AS (
    SELECT
        purchasing_group, plant, it.material_group AS material_group, it.description AS description,
        supplier_id, it.product_id AS product_id,
        CASE WHEN regexp_matches(regexp_replace(it.quantity, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN TRY_CAST(regexp_replace(it.quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS quantity,
        CASE WHEN regexp_matches(regexp_replace(it.unit_price, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN TRY_CAST(regexp_replace(it.unit_price, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS unit_price,
        CASE WHEN regexp_matches(regexp_replace(it.net_value, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN TRY_CAST(regexp_replace(it.net_value, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS net_value,
        it.unit AS unit, purchase_order_id,
        CASE
            WHEN created_date IS NULL OR created_date = '' THEN NULL
            WHEN regexp_matches(created_text, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                 AND TRY_CAST(CASE WHEN length(created_text) > 10
                                   THEN regexp_replace(created_text, '(Z|[+-]\d{2}(:?\d{2})?)$', '')
                                   ELSE created_text END AS TIMESTAMP) IS NOT NULL
                THEN TRY_CAST(CASE WHEN length(created_text) > 10
                                   THEN regexp_replace(created_text, '(Z|[+-]\d{2}(:?\d{2})?)$', '')
                                   ELSE created_text END AS TIMESTAMP)
            ELSE error('unparseable created_date: ' || created_date)
        END AS created_date,
        status, feed_file, feed_pos, CAST(item_pos AS INTEGER) AS item_pos
    FROM raw
)
SELECT
    purchasing_group, plant, material_group, description, supplier_id, product_id,
    quantity, unit_price, net_value, strftime(created_date, '%Y-%m') AS month, unit,
    purchase_order_id, created_date, status, feed_file, feed_pos, item_pos
FROM typed
