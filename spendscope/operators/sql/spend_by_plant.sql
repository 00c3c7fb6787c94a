SELECT plant AS plant,
       CAST(COALESCE(SUM(net_value), 0) AS DOUBLE) AS net_value,
       CAST(COALESCE(SUM(quantity), 0) AS DOUBLE) AS quantity
FROM lines WHERE plant IS NOT NULL GROUP BY plant ORDER BY COALESCE(SUM(net_value), 0) DESC, plant
