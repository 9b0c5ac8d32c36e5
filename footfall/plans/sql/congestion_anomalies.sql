-- uses: nearby_population
WITH centred AS (
    SELECT *, median(population_500m::DOUBLE) OVER (PARTITION BY place_id, base_hour) AS median_population
    FROM nearby_population
)
SELECT *, median(abs(population_500m - median_population)) OVER (PARTITION BY place_id, base_hour) AS mad,
       0.6745::DOUBLE * (population_500m - median_population) / nullif(mad, 0) AS z_score,
       abs(z_score) > 3.5 AS is_anomaly
FROM centred
