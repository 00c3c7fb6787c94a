SELECT purchasing_group, plant, material_group, description, supplier_id, product_id, quantity, unit_price,
       net_value, strftime(created_date, '%B') AS month, unit, purchase_order_id, created_date, status,
       purchasing_group AS department
FROM lines
