SELECT product_id, created_date, quantity FROM lines
