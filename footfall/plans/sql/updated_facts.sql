-- uses: stg_population, public_feed_facts
-- The fact table after both the recorded calls and the delivered files are merged into it.
WITH candidates AS (
    SELECT *, false AS staged
    FROM fact_population_hourly ANTI JOIN public_feed_facts USING (area_id, source, base_date, base_hour)
    UNION ALL BY NAME
    SELECT *, false AS staged FROM public_feed_facts
    UNION ALL BY NAME
    SELECT * EXCLUDE (lng, lat), collected_at AS loaded_at, {'lng': lng, 'lat': lat} AS geom, true AS staged
    FROM stg_population
)
FROM candidates
WINDOW same_key AS (PARTITION BY area_id, source, base_date, base_hour)
QUALIFY NOT bool_or(staged) OVER same_key
    OR row_number() OVER (
        same_key ORDER BY base_time DESC, loaded_at DESC, population_total DESC, max_population DESC,
                          CASE WHEN abs(geom.lng) <= 180 AND abs(geom.lat) <= 90 THEN [geom.lat, geom.lng] END DESC
    ) = 1
