-- uses: popularity_index, pairs_in_range
WITH earlier AS (
    SELECT place_id, place_name, base_date, base_hour, sum(people) AS population,
           max(sum(people)) OVER (PARTITION BY place_id) AS peak
    FROM pairs_in_range
    WHERE loaded_at IS NULL OR loaded_at < TIMESTAMPTZ '2025-02-28 00:00:00+00'
    GROUP BY place_id, place_name, base_date, base_hour
)
SELECT m.place_id, m.place_name, m.base_date, m.base_hour, population_nearby, m.popularity_index, baseline_avg,
       CASE WHEN e.population IS NULL THEN 'inserted'
            WHEN e.population <> population_nearby THEN 'recounted'
            WHEN e.peak <> max(population_nearby) OVER (PARTITION BY m.place_id) THEN 'rescaled'
            ELSE 'same' END AS change
FROM popularity_index m
LEFT JOIN earlier e
    ON e.place_id IS NOT DISTINCT FROM m.place_id AND e.place_name IS NOT DISTINCT FROM m.place_name
    AND e.base_date IS NOT DISTINCT FROM m.base_date AND e.base_hour IS NOT DISTINCT FROM m.base_hour
