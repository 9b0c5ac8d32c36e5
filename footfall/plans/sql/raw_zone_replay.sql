-- uses: ok_calls
SELECT collected_at,
       CASE c.source WHEN 'google_places' THEN 'google_places_text_search' ELSE 'seoul_citydata_ppltn' END AS source,
       name,
       CASE c.source WHEN 'google_places' THEN json_extract_string(body, '$.places[0].id') END AS place_id,
       body AS raw_json
FROM ok_calls c
WHERE c.source IN ('google_places', 'seoul_population') AND utc::DATE BETWEEN '2025-02-23' AND '2025-03-02'
