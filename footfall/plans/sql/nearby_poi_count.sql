-- uses: located_places, place_types
WITH neighbours AS (
    SELECT DISTINCT a.place_id, b.place_id AS other
    FROM located_places a, located_places b
    WHERE a.place_id <> b.place_id AND distance_m(a, b) <= 500
)
SELECT place_id, NULL::VARCHAR AS poi_type, count(DISTINCT other) AS n_pois
FROM dim_place LEFT JOIN neighbours USING (place_id)
WHERE place_id IS NOT NULL
GROUP BY place_id
UNION ALL
SELECT n.place_id, place_type, count(*) FROM neighbours n JOIN place_types t ON t.place_id = other GROUP BY ALL
