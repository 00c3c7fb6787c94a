SELECT material_group AS material_group,
       CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS net_value,
       CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines WHERE material_group IS NOT NULL GROUP BY material_group ORDER BY COALESCE(SUM(net_value), 0) DESC, material_group
