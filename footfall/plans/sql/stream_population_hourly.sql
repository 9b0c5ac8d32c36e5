-- uses: stg_population
SELECT area_id, base_date, base_hour, base_time, response_id, congestion_level, population_total, max_population
FROM stg_population
WHERE collected_at <= to_timestamp(epoch(base_date) + (base_hour - 9) * 3600) + INTERVAL 90 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY area_id, base_date, base_hour
    ORDER BY base_time DESC, collected_at DESC, response_id DESC, position DESC
) = 1
