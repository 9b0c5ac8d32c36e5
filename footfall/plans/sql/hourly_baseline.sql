-- uses: nearby_population
SELECT place_id, base_hour, count(*) AS n_rows, avg(population_500m::DOUBLE) AS baseline_avg
FROM nearby_population
GROUP BY place_id, base_hour
