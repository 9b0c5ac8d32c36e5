SELECT area_id, source, base_date, base_hour, base_time, loaded_at, population_total, max_population,
       count(DISTINCT base_time) OVER same_hour AS n_snapshots
FROM fact_population_hourly
WHERE area_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL
WINDOW same_hour AS (PARTITION BY area_id, source, base_date, base_hour)
QUALIFY row_number() OVER (
    same_hour ORDER BY base_time DESC, loaded_at DESC, population_total DESC, max_population DESC
) = 1
