-- uses: city_context, stg_population
WITH reports AS (
    SELECT * FROM city_context WHERE section != 'events'
    UNION ALL BY NAME
    SELECT response_id, position, area_id, base_time AS start_time, 'population' AS section,
           coalesce(population_total, max_population) AS people
    FROM stg_population
    WHERE people IS NOT NULL
), latest AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(start_time)) + INTERVAL 9 HOUR) AS local_hour
    FROM reports
    WHERE area_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area_id, local_hour, section, if(section = 'weather', NULL, label)
        ORDER BY start_time DESC, response_id DESC, position DESC
    ) = 1
)
SELECT area_id, local_hour::DATE AS base_date, hour(local_hour) AS base_hour, any_value(people) AS population,
       any_value(label) FILTER (section = 'weather') AS weather,
       any_value(measure) FILTER (section = 'weather') AS temperature_c,
       avg(measure) FILTER (section = 'traffic') AS mean_speed_kmh,
       sum(measure) FILTER (section = 'commerce') AS payments
FROM latest
GROUP BY area_id, local_hour
