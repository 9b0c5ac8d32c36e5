-- uses: located_places, located_population
SELECT 'place' AS entity, place_id AS entity_id, lng, lat, count(*) AS n_rows FROM located_places GROUP BY ALL
UNION ALL
SELECT 'area', area_id, lng, lat, count(*) FROM located_population GROUP BY ALL
