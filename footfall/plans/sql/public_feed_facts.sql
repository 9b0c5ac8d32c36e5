-- uses: population_csv_ingest
-- The winning delivered row of each area and hour, as a row of the fact table.
SELECT area_id, 'living_population' AS source, base_date, base_hour, d.area_name,
       (base_date + to_hours(base_hour - 9)) AT TIME ZONE 'UTC' AS base_time,
       TIMESTAMPTZ '2025-03-03 12:00:00+00' AS loaded_at, population_total, male_count, female_count,
       CASE WHEN abs(lng) <= 180 AND abs(lat) <= 90 THEN {'lng': lng, 'lat': lat} END AS geom
FROM population_csv_ingest d LEFT JOIN dim_area USING (area_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY area_id, base_date, base_hour
    ORDER BY file_name DESC, population_total DESC, male_count DESC, female_count DESC, d.area_name DESC
) = 1
