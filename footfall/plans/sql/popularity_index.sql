-- uses: nearby_population
-- The index table without loaded_at, which is the time of the run.
SELECT base_date, base_hour, place_id, place_name, 'population_500m' AS source, population_500m AS population_nearby,
       population_500m / nullif(max(population_500m) OVER (PARTITION BY place_id), 0) * 100 AS popularity_index,
       avg(population_500m::DOUBLE) OVER (PARTITION BY place_id, base_hour) AS baseline_avg,
       dayname(base_date) AS day_of_week, false AS is_holiday, NULL::VARCHAR AS weather, NULL::VARCHAR AS event_name
FROM nearby_population
