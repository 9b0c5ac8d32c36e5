-- uses: stg_population
WITH candidates AS (
    SELECT area_id, source, base_date, base_hour, base_time, loaded_at, population_total, max_population,
           false AS staged
    FROM fact_population_hourly
    UNION ALL
    SELECT area_id, source, base_date, base_hour, base_time, collected_at, population_total, max_population, true
    FROM stg_population
)
SELECT * EXCLUDE staged
FROM candidates
WINDOW same_key AS (PARTITION BY area_id, source, base_date, base_hour)
QUALIFY NOT bool_or(staged) OVER same_key
    OR row_number() OVER (
        same_key ORDER BY base_time DESC, loaded_at DESC, population_total DESC, max_population DESC
    ) = 1
