-- uses: index_hours, day_types
SELECT place_id, place_name, base_date, base_hour, popularity_index,
       coalesce(day_type = 'holiday', false) AS is_holiday, holiday_name, day_type
FROM index_hours LEFT JOIN day_types USING (base_date)
