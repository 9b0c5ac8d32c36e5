-- uses: index_hours, located_places
WITH gauges AS (
    SELECT DISTINCT zone_id, geom.lng AS lng, geom.lat AS lat
    FROM weather_readings
    WHERE abs(geom.lng) <= 180 AND abs(geom.lat) <= 90
), zones AS (
    SELECT place_id, first(zone_id ORDER BY distance_m(g, p), zone_id) AS zone_id
    FROM located_places p, gauges g
    WHERE distance_m(g, p) <= 5000
    GROUP BY place_id
), recent AS (
    SELECT zone_id, hour_start, observed_at, weather, temperature_c
    FROM (SELECT DISTINCT hour_start FROM index_hours)
    JOIN weather_readings ON observed_at BETWEEN hour_start - INTERVAL 3 HOUR AND hour_start
    WHERE weather IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, hour_start ORDER BY observed_at DESC, reading_id DESC) = 1
)
SELECT * FROM index_hours LEFT JOIN zones USING (place_id) LEFT JOIN recent USING (zone_id, hour_start)
