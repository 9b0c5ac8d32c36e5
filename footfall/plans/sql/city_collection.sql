-- uses: collection_targets, judged_calls, city_context
WITH targets AS (
    SELECT manifest_id, (row_number() OVER (PARTITION BY manifest_id ORDER BY ordinal) - 1)::INT AS ordinal, name
    FROM collection_targets WHERE source = 'seoul_population'
), answers AS (
    SELECT manifest_id, name, response_id, outcome, CASE outcome WHEN 'ok' THEN body END AS payload
    FROM judged_calls WHERE source = 'city_data'
    QUALIFY row_number() OVER (PARTITION BY manifest_id, name ORDER BY collected_at DESC, response_id DESC) = 1
), counts AS (
    SELECT response_id, count(*) FILTER (section = 'weather') AS n_weather,
           count(*) FILTER (section = 'events') AS n_events, count(*) FILTER (section = 'traffic') AS n_traffic,
           count(*) FILTER (section = 'commerce') AS n_commerce
    FROM answers LEFT JOIN city_context USING (response_id)
    WHERE outcome = 'ok'
    GROUP BY response_id
)
SELECT manifest_id, ordinal, name,
       'http://city.example/{KEY}/json/citydata/1/5/' || replace(url_encode(name), '%2F', '/') AS url,
       coalesce(outcome, 'no_response') AS outcome, payload ->> 'area_id' AS area_id,
       n_weather, n_events, n_traffic, n_commerce
FROM targets LEFT JOIN answers USING (manifest_id, name) LEFT JOIN counts USING (response_id)
