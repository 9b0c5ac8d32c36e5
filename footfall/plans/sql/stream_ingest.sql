-- uses: stg_population
SELECT response_id, position, collected_at, area_id, area_name, base_time, base_date, base_hour, congestion_level,
       min_population, max_population, population_total, lng, lat
FROM stg_population
