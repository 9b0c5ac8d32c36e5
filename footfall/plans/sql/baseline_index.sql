-- uses: popularity_index
SELECT place_id, place_name, base_date, base_hour, population_nearby, baseline_avg,
       max(population_nearby) OVER (PARTITION BY place_id) AS peak_population,
       population_nearby / nullif(baseline_avg, 0) * 100 AS baseline_index
FROM popularity_index
