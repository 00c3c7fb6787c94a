SELECT strftime(created_date, '%Y-%m') AS month,
       CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS net_value,
       CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines WHERE created_date IS NOT NULL GROUP BY 1 ORDER BY 1
