-- Orders under the first key of each delivery body, in document order.
WITH arrays AS (
    SELECT file_name, landed_at, (CAST(body AS JSON)) -> (json_keys(CAST(body AS JSON))[1]) AS arr
    FROM order_envelopes
),
orders AS (
    SELECT file_name, landed_at, pos, arr -> CAST(pos AS INTEGER) AS o
    FROM (SELECT file_name, landed_at, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS pos FROM arrays)
)
SELECT
    o ->> 'purchase_order_id' AS purchase_order_id, o ->> 'created_date' AS created_date, o ->> 'status' AS status,
    o ->> 'supplier_id' AS supplier_id, o ->> 'plant' AS plant, o ->> 'purchasing_group' AS purchasing_group,
    json_transform(o -> 'items', '[{"product_id": "VARCHAR", "description": "VARCHAR", "quantity": "VARCHAR", "unit": "VARCHAR", "unit_price": "VARCHAR", "net_value": "VARCHAR", "material_group": "VARCHAR"}]') AS items,
    file_name AS feed_file, CAST(pos AS BIGINT) AS feed_pos, landed_at
FROM orders
