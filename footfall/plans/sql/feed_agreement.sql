WITH latest AS (
    SELECT area_id, source, base_date, base_hour, coalesce(population_total, max_population) AS population
    FROM fact_population_hourly
    WHERE population >= 0
    QUALIFY row_number() OVER (
        PARTITION BY area_id, source, base_date, base_hour ORDER BY base_time DESC, loaded_at DESC, population DESC
    ) = 1
)
SELECT area_id, other.source, count(*) AS n_hours,
       sum(other.population) / nullif(sum(trusted.population), 0) AS level_ratio,
       avg(abs(other.population - trusted.population)) AS mean_abs_difference,
       CASE WHEN count(DISTINCT other.population) > 1 AND count(DISTINCT trusted.population) > 1
            THEN corr(other.population, trusted.population) END AS correlation
FROM latest other JOIN latest trusted USING (area_id, base_date, base_hour)
WHERE trusted.source = 'seoul_citydata_ppltn' AND other.source IS DISTINCT FROM trusted.source
GROUP BY area_id, other.source
