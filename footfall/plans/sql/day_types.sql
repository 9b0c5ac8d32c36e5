SELECT base_date,
       CASE WHEN base_date IN (SELECT base_date FROM holiday_calendar) THEN 'holiday'
            WHEN isodow(base_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       (SELECT string_agg(DISTINCT holiday_name, ', ' ORDER BY holiday_name)
        FROM holiday_calendar h WHERE h.base_date = d.base_date) AS holiday_name
FROM (SELECT DISTINCT base_date FROM fact_population_hourly WHERE base_date IS NOT NULL) d
