SELECT area_id, base_date, base_hour, coalesce(population_total, max_population) AS population,
       CASE source WHEN 'seoul_citydata_ppltn' THEN 1 WHEN 'living_population' THEN 2 ELSE 3 END AS tier
FROM fact_population_hourly
WHERE area_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL AND population >= 0
QUALIFY row_number() OVER (
    PARTITION BY area_id, base_date, base_hour ORDER BY tier, base_time DESC, loaded_at DESC, population DESC
) = 1
