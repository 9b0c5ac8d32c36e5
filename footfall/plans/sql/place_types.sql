SELECT DISTINCT place_id, place_type
FROM (SELECT place_id, unnest(types) AS place_type FROM dim_place)
WHERE place_id IS NOT NULL AND place_type IS NOT NULL
