-- uses: index_hours, located_places
WITH latest AS (
    SELECT place_id, place_name, base_date, base_hour, population_nearby, popularity_index
    FROM index_hours
    WHERE hour_start <= TIMESTAMPTZ '2025-02-28 18:00:00+09'
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY hour_start DESC, place_name) = 1
), sites AS (
    SELECT place_id, lng, lat, rating
    FROM located_places
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY updated_at DESC, lat DESC, lng DESC, rating DESC) = 1
)
SELECT * FROM latest JOIN sites USING (place_id)
