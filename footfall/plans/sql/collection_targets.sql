WITH entries AS (
    SELECT manifest_id, 'google_places' AS source, unnest(google_place_queries) AS name,
           generate_subscripts(google_place_queries, 1) AS place
    FROM target_manifests
    UNION ALL
    SELECT manifest_id, 'seoul_population', unnest(seoul_realtime_areas), generate_subscripts(seoul_realtime_areas, 1)
    FROM target_manifests
)
SELECT manifest_id, (row_number() OVER (PARTITION BY manifest_id ORDER BY source, place) - 1)::INT AS ordinal,
       source, name
FROM entries
WHERE name IS NOT NULL
