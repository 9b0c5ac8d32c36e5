-- uses: dim_event_upsert, area_centres, area_hour_population
WITH usable AS (SELECT * FROM dim_event_upsert WHERE usable),
hours AS (
    SELECT *, isodow(base_date) AS weekday, to_timestamp(epoch(base_date) + (base_hour - 9) * 3600) AS hour_start
    FROM area_hour_population
), near AS MATERIALIZED (
    SELECT event_id, start_time, end_time, area_id FROM usable e, area_centres a WHERE distance_m(e, a) <= 500
), touched AS (
    SELECT * FROM near JOIN hours USING (area_id)
    WHERE start_time < hour_start + INTERVAL 1 HOUR AND end_time > hour_start
), quiet AS (
    SELECT area_id, weekday, base_hour, avg(population::DOUBLE) AS expectation
    FROM hours ANTI JOIN touched USING (area_id, hour_start)
    GROUP BY ALL
), compared AS (
    SELECT event_id, population, expectation FROM touched JOIN quiet USING (area_id, weekday, base_hour)
)
SELECT event_id, count(population) AS n_area_hours, sum(population)::BIGINT AS observed, sum(expectation) AS expected,
       CASE WHEN expected > 0 THEN observed / expected END AS uplift_ratio
FROM usable LEFT JOIN compared USING (event_id)
GROUP BY event_id
