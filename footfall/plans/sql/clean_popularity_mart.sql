-- uses: clean_sites, area_centres, area_hour_population
WITH near AS MATERIALIZED (
    SELECT place_id, place_name, area_id FROM clean_sites p, area_centres a WHERE distance_m(p, a) <= 500
), sums AS (
    SELECT place_id, base_date, base_hour, place_name, count(*) AS n_areas, sum(population)::BIGINT AS population_nearby
    FROM near JOIN area_hour_population USING (area_id)
    GROUP BY ALL
)
SELECT *, population_nearby / nullif(max(population_nearby) OVER (PARTITION BY place_id), 0) * 100 AS popularity_index,
       avg(population_nearby::DOUBLE) OVER (PARTITION BY place_id, base_hour) AS baseline_avg
FROM sums
