-- uses: index_context
SELECT place_id, factor, level, count(*) AS n_rows, avg(population_nearby::DOUBLE) AS mean_population,
       CASE WHEN sum(baseline_avg) > 0 THEN sum(population_nearby) / sum(baseline_avg) END AS baseline_ratio
FROM (
    SELECT place_id, population_nearby, baseline_avg, unnest(['day_type', 'weather', 'event']) AS factor,
           unnest([day_type, coalesce(weather, 'unknown'), event]) AS level
    FROM index_context
    WHERE place_id IS NOT NULL AND hour_start IS NOT NULL
)
GROUP BY ALL
