-- uses: judged_calls
SELECT collected_at, name AS area_name, body AS raw_json, 'seoul_citydata_ppltn' AS source
FROM judged_calls c
WHERE c.source = 'seoul_population' AND outcome = 'ok'
