-- uses: index_hours
SELECT * FROM index_hours
WHERE place_id IS NOT NULL AND base_date IS NOT NULL AND base_hour IS NOT NULL AND popularity_index IS NOT NULL
