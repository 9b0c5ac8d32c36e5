-- uses: located_places
WITH RECURSIVE named AS (
    SELECT place_id, replace(lower(display_name), ' ', '') AS name, lng, lat FROM located_places WHERE place_id NOTNULL
), links AS (
    SELECT a.place_id AS one, b.place_id AS other
    FROM named a JOIN named b ON a.name = b.name AND a.name <> '' AND distance_m(a, b) <= 50
), reached(place_id, member) AS (
    SELECT place_id, place_id FROM dim_place WHERE place_id IS NOT NULL
    UNION
    SELECT place_id, other FROM reached JOIN links ON member = one
)
SELECT place_id, min(member) AS canonical_id, count(DISTINCT member) AS group_size FROM reached GROUP BY place_id
