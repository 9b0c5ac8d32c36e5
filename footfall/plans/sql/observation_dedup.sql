SELECT area_id, source, base_time, loaded_at, population_total, max_population, count(*) OVER observation AS n_rows
FROM fact_population_hourly
WHERE area_id IS NOT NULL AND base_time IS NOT NULL
WINDOW observation AS (PARTITION BY area_id, source, base_time)
QUALIFY row_number() OVER (observation ORDER BY loaded_at DESC, population_total DESC, max_population DESC) = 1
