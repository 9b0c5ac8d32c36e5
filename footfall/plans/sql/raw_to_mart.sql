-- uses: stg_place, stg_population
WITH places AS (
    SELECT place_id,
           last(display_name ORDER BY collected_at, response_id, position) FILTER (display_name NOTNULL) AS place_name,
           last(lng ORDER BY collected_at, response_id, position) FILTER (abs(lng) <= 180 AND abs(lat) <= 90) AS lng,
           last(lat ORDER BY collected_at, response_id, position) FILTER (abs(lng) <= 180 AND abs(lat) <= 90) AS lat
    FROM stg_place
    GROUP BY place_id
), facts AS (
    SELECT * FROM stg_population
    QUALIFY row_number() OVER (
        PARTITION BY area_id, base_date, base_hour
        ORDER BY base_time DESC, collected_at DESC, response_id DESC, position DESC
    ) = 1
), sums AS (
    SELECT place_id, base_date, base_hour, place_name,
           sum(coalesce(population_total, max_population, 0))::BIGINT AS population_nearby
    FROM places p, facts f
    WHERE p.lng IS NOT NULL AND f.lng IS NOT NULL AND distance_m(p, f) <= 500
    GROUP BY ALL
)
SELECT *, population_nearby / nullif(max(population_nearby) OVER (PARTITION BY place_id), 0) * 100 AS popularity_index,
       avg(population_nearby::DOUBLE) OVER (PARTITION BY place_id, base_hour) AS baseline_avg,
       dayname(base_date) AS day_of_week
FROM sums
