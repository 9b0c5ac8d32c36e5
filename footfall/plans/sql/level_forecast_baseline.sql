-- The label forecast without the model's prediction.
WITH hours AS (
    SELECT area_id, base_date, base_hour, lower(trim(congestion_level, ' ')) AS level,
           list_position(['relaxed', 'normal', 'busy', 'crowded'], level) AS grade
    FROM fact_population_hourly
    WHERE area_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL AND grade > 0
    QUALIFY row_number() OVER (
        PARTITION BY area_id, base_date, base_hour ORDER BY base_time DESC, loaded_at DESC, grade DESC
    ) = 1
), counts AS (
    SELECT area_id, base_hour, level, grade, count(*) AS n FROM hours WHERE base_date < '2025-02-24' GROUP BY ALL
), usual AS (
    SELECT area_id, base_hour, first(level ORDER BY n DESC, grade) AS usual FROM counts GROUP BY ALL
)
SELECT area_id, base_date, base_hour, level AS actual_level,
       coalesce(usual, (SELECT level FROM counts GROUP BY level, grade ORDER BY sum(n) DESC, grade LIMIT 1))
           AS usual_level
FROM hours LEFT JOIN usual USING (area_id, base_hour)
WHERE base_date >= '2025-02-24'
