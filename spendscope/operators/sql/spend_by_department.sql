SELECT purchasing_group AS department,
       CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS net_value,
       CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines WHERE purchasing_group IS NOT NULL GROUP BY purchasing_group ORDER BY COALESCE(SUM(net_value), 0) DESC, purchasing_group
