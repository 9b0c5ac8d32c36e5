-- uses: index_context, place_riders, nearby_poi_count
-- One row per adjustable index row and factor.
WITH traits AS (
    SELECT place_id, max(rating) FILTER (NOT isnan(rating)) AS rating, max(user_rating_count) AS reviews,
           max(n_pois) AS n_pois
    FROM dim_place JOIN nearby_poi_count USING (place_id)
    WHERE poi_type IS NULL
    GROUP BY place_id
)
SELECT place_id, place_name, base_date, base_hour, popularity_index,
       unnest(['day_type', 'weather', 'event', 'transit', 'poi', 'rating', 'reviews']) AS factor,
       coalesce(unnest([
           day_type, weather, event,
           CASE WHEN riders < 100 THEN 'low' WHEN riders < 500 THEN 'mid' WHEN riders >= 500 THEN 'high' END,
           CASE WHEN n_pois < 5 THEN 'low' WHEN n_pois < 20 THEN 'mid' WHEN n_pois >= 20 THEN 'high' END,
           CASE WHEN rating < 3.5 THEN 'low' WHEN rating < 4.5 THEN 'mid' WHEN rating >= 4.5 THEN 'high' END,
           CASE WHEN reviews < 100 THEN 'low' WHEN reviews < 1000 THEN 'mid' WHEN reviews >= 1000 THEN 'high' END
       ]), 'unknown') AS level
FROM index_context JOIN traits USING (place_id) LEFT JOIN place_riders USING (place_id, base_date, base_hour)
WHERE popularity_index IS NOT NULL
