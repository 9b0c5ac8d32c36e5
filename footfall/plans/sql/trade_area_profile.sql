-- uses: district_points, district_population, located_places, area_centres
WITH shops AS (
    SELECT district_id, count(*) AS n_places, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT district_id, place_id FROM district_points JOIN located_places USING (lng, lat))
    JOIN (SELECT place_id, max(rating) FILTER (NOT isnan(rating)) AS rating FROM dim_place GROUP BY ALL)
        USING (place_id)
    GROUP BY ALL
), crowds AS (
    SELECT district_id, avg(population::DOUBLE) AS mean_population FROM district_population GROUP BY ALL
), peaks AS (
    SELECT district_id, first(base_hour ORDER BY mean DESC, base_hour) AS peak_hour
    FROM (SELECT district_id, base_hour, avg(population::DOUBLE) AS mean FROM district_population GROUP BY ALL)
    GROUP BY ALL
), sales AS (
    SELECT district_id, sum(amount_won)::BIGINT AS amount_won
    FROM district_points JOIN area_centres USING (lng, lat) JOIN card_spend USING (area_id)
    GROUP BY ALL
)
SELECT district_id, coalesce(n_places, 0) AS n_places, mean_rating, mean_population, peak_hour, amount_won
FROM district_shapes
LEFT JOIN shops USING (district_id)
LEFT JOIN crowds USING (district_id)
LEFT JOIN peaks USING (district_id)
LEFT JOIN sales USING (district_id)
WHERE kind = 'trade'
