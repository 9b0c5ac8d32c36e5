-- uses: area_hour_population
WITH forecasts AS (
    SELECT h.area_id, h.base_date, h.population, abs(avg(e.population::DOUBLE) - h.population) AS error
    FROM area_hour_population h
    JOIN area_hour_population e
        ON e.area_id = h.area_id AND e.base_hour = h.base_hour AND isodow(e.base_date) = isodow(h.base_date)
        AND e.base_date < h.base_date
    GROUP BY h.area_id, h.base_date, h.base_hour, h.population
)
SELECT area_id, date_trunc('week', base_date)::DATE AS week_start, count(*) AS n_hours,
       sum(population)::BIGINT AS actual_sum, avg(error) AS mean_abs_error,
       sum(error) / nullif(sum(population), 0) AS relative_error
FROM forecasts
GROUP BY ALL
