-- uses: area_hour_population
WITH observed AS (
    SELECT *, base_date + to_hours(base_hour) AS time FROM area_hour_population
), gaps AS (
    SELECT *, lead(population) OVER w AS next_population, date_diff('hour', time, lead(time) OVER w) AS steps
    FROM observed
    WINDOW w AS (PARTITION BY area_id ORDER BY time)
)
SELECT area_id, time::DATE AS base_date, hour(time) AS base_hour, population, false AS filled FROM observed
UNION ALL
SELECT area_id, (time + to_hours(step))::DATE, hour(time + to_hours(step)),
       population + floor((next_population - population) * step / steps)::BIGINT, true
FROM gaps JOIN (VALUES (1), (2), (3)) AS missing(step) ON step < steps
WHERE steps <= 4
