-- uses: index_weather, place_types
SELECT place_type, weather,
       CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'unknown'
            WHEN temperature_c < 0 THEN 'freezing'
            WHEN temperature_c < 10 THEN 'cold'
            ELSE 'mild' END AS temperature_band,
       count(*) AS n_rows, count(DISTINCT place_id) AS n_places, avg(popularity_index) AS mean_index,
       avg(population_nearby / baseline_avg) FILTER (baseline_avg > 0) AS baseline_ratio
FROM index_weather JOIN place_types USING (place_id)
WHERE weather IS NOT NULL
GROUP BY ALL
