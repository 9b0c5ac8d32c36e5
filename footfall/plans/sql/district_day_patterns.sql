-- uses: district_population, day_types
WITH curves AS (
    SELECT district_id, day_type, base_hour, count(*) AS n_days, avg(population::DOUBLE) AS mean_population
    FROM district_population JOIN day_types USING (base_date)
    WHERE kind = 'admin'
    GROUP BY ALL
)
SELECT c.*, c.mean_population / nullif(w.mean_population, 0) AS weekday_ratio,
       row_number() OVER (PARTITION BY c.district_id, c.day_type ORDER BY c.mean_population DESC, c.base_hour) = 1
           AS is_peak
FROM curves c
LEFT JOIN curves w ON w.district_id = c.district_id AND w.base_hour = c.base_hour AND w.day_type = 'weekday'
