WITH expected AS (
    SELECT area_id, n, DATE '2025-02-03' + (n // 24)::INT AS base_date, n - n // 24 * 24 AS base_hour
    FROM dim_area, range(28 * 24) hours(n)
), missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY area_id ORDER BY n) AS run
    FROM expected ANTI JOIN fact_population_hourly USING (area_id, base_date, base_hour)
)
SELECT area_id, base_date, base_hour, count(*) OVER (PARTITION BY area_id, run) AS gap_hours FROM missing
