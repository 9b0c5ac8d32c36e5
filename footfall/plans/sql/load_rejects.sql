-- uses: population_records
SELECT response_id, position, name, collected_at,
       list_sort(if(area_id IS NULL, ['area_id'], []) || if(base_time IS NULL, ['base_time'], [])
           || [count_names[i] FOR i IN range(1, 12) IF count_texts[i] IS NOT NULL AND counts[i] IS NULL])
           AS failed_columns
FROM population_records
WHERE len(failed_columns) > 0
