-- uses: ok_calls
WITH refreshes AS (
    SELECT place_id, updated_at AS time FROM dim_place WHERE place_id IS NOT NULL
    UNION ALL
    SELECT name, collected_at FROM ok_calls WHERE source = 'place_details' AND name IN (SELECT place_id FROM dim_place)
)
SELECT place_id, max(time) FILTER (time <= TIMESTAMPTZ '2025-03-03 12:00:00+00') AS last_refreshed,
       'https://places.example/v1/places/' || place_id AS url,
       'id,displayName,formattedAddress,location,types,rating,userRatingCount,regularOpeningHours,businessStatus'
           AS field_mask
FROM refreshes
GROUP BY place_id
HAVING last_refreshed IS NULL OR last_refreshed <= TIMESTAMPTZ '2025-02-24 12:00:00+00'
