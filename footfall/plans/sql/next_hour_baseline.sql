-- uses: area_hour_population
-- The next hour's forecast without the model's prediction.
SELECT h.area_id, h.base_date, h.base_hour, h.population AS actual, e.population AS previous_population
FROM area_hour_population h
JOIN area_hour_population e
    ON e.area_id = h.area_id AND e.base_date + to_hours(e.base_hour + 1) = h.base_date + to_hours(h.base_hour)
WHERE h.base_date >= '2025-02-24'
