SELECT *,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'missing'
            WHEN isnan(lat) OR isnan(lng) OR abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range'
            WHEN lat BETWEEN 33 AND 44 AND lng BETWEEN 124 AND 135 THEN 'ok'
            ELSE 'outside_box' END AS verdict
FROM (
    SELECT 'place' AS entity, place_id AS entity_id, lat, lng FROM dim_place
    UNION ALL
    SELECT 'area', area_id, lat, lng FROM dim_area
)
