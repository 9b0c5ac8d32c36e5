-- uses: nearby_population
-- The week's forecast without the model's prediction.
WITH hours AS (
    SELECT place_id, base_date, base_hour, max(population_500m) AS actual
    FROM nearby_population
    WHERE place_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, CASE WHEN base_date < '2025-02-24' THEN actual::DOUBLE END AS known FROM hours
)
SELECT place_id, base_date, base_hour, actual, avg(known) OVER (PARTITION BY place_id) AS training_mean,
       coalesce(avg(known) OVER (PARTITION BY place_id, isodow(base_date), base_hour),
                avg(known) OVER (PARTITION BY place_id, base_hour), training_mean) AS seasonal_mean
FROM marked
QUALIFY training_mean > 0 AND base_date >= '2025-02-24'
