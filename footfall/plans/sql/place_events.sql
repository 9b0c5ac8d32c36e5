-- uses: index_hours, located_places, dim_event_upsert
WITH near AS MATERIALIZED (
    SELECT DISTINCT place_id, event_id, event_name, start_time, end_time
    FROM located_places p, (SELECT * FROM dim_event_upsert WHERE usable) e
    WHERE distance_m(p, e) <= 500
)
SELECT place_id, hour_start, count(DISTINCT event_id) AS n_events,
       string_agg(DISTINCT event_name, ', ' ORDER BY event_name) AS event_name
FROM index_hours JOIN near USING (place_id)
WHERE start_time < hour_start + INTERVAL 1 HOUR AND end_time > hour_start
GROUP BY ALL
