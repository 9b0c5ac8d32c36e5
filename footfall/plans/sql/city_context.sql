-- uses: ok_calls
WITH sections(section, label_field, start_field, measure_field) AS (
    VALUES ('weather', 'condition', 'observed_at', 'temperature_c'), ('events', 'name', 'start_time', NULL),
           ('traffic', 'road', 'observed_at', 'speed_kmh'), ('commerce', 'category', 'observed_at', 'payment_count')
), lists AS (
    SELECT response_id, body ->> 'area_id' AS area_id, s.*, try_cast(json_extract(body, section) AS JSON[]) AS items
    FROM ok_calls, sections s
    WHERE source = 'city_data'
), elements AS (
    SELECT * EXCLUDE items, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item FROM lists
)
SELECT response_id, section, position, area_id, json_extract_string(item, label_field) AS label,
       try_cast(json_extract_string(item, start_field) AS TIMESTAMPTZ) AS start_time,
       CASE section WHEN 'events' THEN try_cast(item ->> 'end_time' AS TIMESTAMPTZ) END AS end_time,
       try_cast(json_extract_string(item, measure_field) AS DOUBLE) AS measure
FROM elements
