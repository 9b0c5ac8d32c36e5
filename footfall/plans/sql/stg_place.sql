-- uses: ok_calls
WITH lists AS (
    SELECT response_id, collected_at,
           CASE source WHEN 'google_places' THEN json_extract(body, '$.places[*]') ELSE [body::JSON] END AS hits
    FROM ok_calls
    WHERE source IN ('google_places', 'place_details')
), hits AS (
    SELECT response_id, (generate_subscripts(hits, 1) - 1)::INT AS position, collected_at, unnest(hits) AS hit
    FROM lists
)
SELECT response_id, position, collected_at,
       hit ->> '$.id' AS place_id,
       hit ->> '$.displayName.text' AS display_name,
       hit ->> '$.formattedAddress' AS formatted_address,
       try_cast(hit ->> '$.location.latitude' AS DOUBLE) AS lat,
       try_cast(hit ->> '$.location.longitude' AS DOUBLE) AS lng,
       try_cast(json_extract(hit, '$.types') AS VARCHAR[]) AS types,
       try_cast(hit ->> '$.rating' AS DOUBLE) AS rating,
       try_cast(hit ->> '$.userRatingCount' AS BIGINT) AS user_rating_count,
       hit ->> '$.businessStatus' AS business_status,
       hit ->> '$.regularOpeningHours' AS regular_opening_hours
FROM hits
WHERE place_id IS NOT NULL
