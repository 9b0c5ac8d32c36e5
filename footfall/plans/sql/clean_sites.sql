-- uses: located_places
SELECT place_id, display_name AS place_name, lng, lat
FROM located_places
WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC, lat DESC, lng DESC, display_name DESC) = 1
