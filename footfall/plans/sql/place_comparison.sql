-- uses: nearby_population, place_types
WITH means AS (
    SELECT place_id, base_hour, avg(population_500m::DOUBLE) AS mean_population
    FROM nearby_population
    WHERE place_id IS NOT NULL AND base_hour IS NOT NULL
    GROUP BY ALL
)
SELECT place_type, base_hour,
       (row_number() OVER (PARTITION BY place_type, base_hour ORDER BY mean_population DESC, place_id))::INT AS ranking,
       place_id, mean_population
FROM (SELECT * FROM means JOIN place_types USING (place_id) UNION ALL BY NAME SELECT * FROM means)
QUALIFY ranking <= 10
