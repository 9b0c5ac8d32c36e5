-- uses: located_places, area_centres
-- The areas of the nearby search plan, without the request for each.
SELECT area_id, count(DISTINCT place_id) AS n_places
FROM area_centres a LEFT JOIN located_places p ON distance_m(a, p) <= 500
GROUP BY area_id
HAVING n_places < 3
