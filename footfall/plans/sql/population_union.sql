-- uses: stg_population, population_csv_ingest
WITH offers AS (
    SELECT 1 AS priority, 'realtime' AS feed, *, collected_at AS loaded_at FROM stg_population
    UNION ALL BY NAME
    SELECT 2 AS priority, 'public' AS feed, * FROM population_csv_ingest WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT 3 AS priority, 'commercial' AS feed, * FROM fact_population_hourly WHERE source IN ('telecom', 'wifi_sensor')
)
SELECT area_id, base_date, base_hour, feed, coalesce(population_total, max_population) AS population,
       (count(DISTINCT feed) OVER same_hour)::INT AS n_feeds
FROM offers
WHERE area_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL AND population >= 0
WINDOW same_hour AS (PARTITION BY area_id, base_date, base_hour)
QUALIFY row_number() OVER (
    same_hour ORDER BY priority, file_name DESC, base_time DESC, loaded_at DESC, population DESC
) = 1
