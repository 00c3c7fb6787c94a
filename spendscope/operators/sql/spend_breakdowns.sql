SELECT dimension, value, CAST(net AS DOUBLE) AS net_value, CAST(qty AS DOUBLE) AS quantity FROM (
    SELECT 'month' AS dimension, strftime(created_date, '%Y-%m') AS value,
           COALESCE(SUM(net_value), 0) AS net, COALESCE(SUM(quantity), 0) AS qty
    FROM lines WHERE created_date IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'department', purchasing_group, COALESCE(SUM(net_value), 0), COALESCE(SUM(quantity), 0)
    FROM lines WHERE purchasing_group IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'plant', plant, COALESCE(SUM(net_value), 0), COALESCE(SUM(quantity), 0)
    FROM lines WHERE plant IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'material_group', material_group, COALESCE(SUM(net_value), 0), COALESCE(SUM(quantity), 0)
    FROM lines WHERE material_group IS NOT NULL GROUP BY 2
) ORDER BY dimension, value
