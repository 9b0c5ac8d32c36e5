-- uses: stg_population, clean_sites, clean_popularity_mart
WITH newest AS (
    SELECT base_time, coalesce(population_total, max_population) AS people, lng, lat
    FROM stg_population
    WHERE people IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area_id ORDER BY base_time DESC, collected_at DESC, response_id DESC, position DESC
    ) = 1
), peaks AS (
    SELECT place_id, max(population_nearby) AS peak_population FROM clean_popularity_mart GROUP BY ALL
)
SELECT place_id, count(*) AS n_areas, sum(people)::BIGINT AS current_population, min(base_time) AS oldest_time,
       peak_population, sum(people) / nullif(peak_population, 0) * 100 AS live_index
FROM clean_sites p JOIN peaks USING (place_id), newest a
WHERE a.lng IS NOT NULL AND distance_m(p, a) <= 500
GROUP BY place_id, peak_population
