-- uses: nearby_population
SELECT place_id, population_500m AS peak_population, base_date, base_hour
FROM nearby_population
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY population_500m DESC, base_date DESC, base_hour DESC) = 1
