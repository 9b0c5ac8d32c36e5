-- uses: public_feed_facts
SELECT area_id, source, base_date, base_hour, area_name, base_time, loaded_at, population_total, max_population,
       male_count, female_count, geom.lng AS lng, geom.lat AS lat
FROM (
    FROM fact_population_hourly ANTI JOIN public_feed_facts USING (area_id, source, base_date, base_hour)
    UNION ALL BY NAME
    FROM public_feed_facts
)
