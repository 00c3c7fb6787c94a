SELECT purchasing_group, plant, material_group, description, supplier_id, product_id, quantity, unit_price,
       net_value, month, unit, purchase_order_id, created_date, status
FROM lines
