-- uses: population_records, area_centres
SELECT response_id, position, collected_at, 'seoul_citydata_ppltn' AS source, area_id,
       trim(record ->> 'area_name', ' ') AS area_name, base_time,
       (make_timestamp(epoch_us(base_time)) + INTERVAL 9 HOUR)::DATE AS base_date,
       hour(make_timestamp(epoch_us(base_time)) + INTERVAL 9 HOUR) AS base_hour,
       lower(trim(record ->> 'congestion_level', ' ')) AS congestion_level,
       record ->> 'congestion_message' AS congestion_message,
       counts[1] AS min_population, counts[2] AS max_population, counts[3] AS population_total,
       counts[4] AS male_count, counts[5] AS female_count, counts[6] AS age_10, counts[7] AS age_20,
       counts[8] AS age_30, counts[9] AS age_40, counts[10] AS age_50, counts[11] AS age_60_plus, lng, lat
FROM population_records LEFT JOIN area_centres USING (area_id)
WHERE area_id IS NOT NULL AND base_time IS NOT NULL
