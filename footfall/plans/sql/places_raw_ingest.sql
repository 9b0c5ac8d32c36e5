-- uses: judged_calls
SELECT collected_at, name AS query, json_extract_string(body, '$.places[0].id') AS place_id, body AS raw_json,
       'google_places_text_search' AS source
FROM judged_calls c
WHERE c.source = 'google_places' AND outcome = 'ok'
