-- uses: located_places, located_population
-- Every pair of a place row and a population row within 500 m.
WITH spots AS (SELECT DISTINCT lng, lat FROM located_population),
near AS MATERIALIZED (
    SELECT place_id, display_name AS place_name, s.lng, s.lat, distance_m(p, s) AS metres
    FROM located_places p, spots s
    WHERE metres <= 500
)
SELECT place_id, place_name, metres, area_id, base_date, base_hour, loaded_at, people
FROM near JOIN located_population USING (lng, lat)
