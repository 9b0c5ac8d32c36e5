WITH once AS (
    SELECT DISTINCT * FROM fact_population_hourly WHERE area_id IS NOT NULL AND base_hour IS NOT NULL
), bands AS (
    SELECT area_id, base_hour, 'sex' AS dimension, unnest(['male_count', 'female_count']) AS band,
           unnest([male_count, female_count]) AS n
    FROM once
    WHERE male_count >= 0 AND female_count >= 0
    UNION ALL
    SELECT area_id, base_hour, 'age', unnest(['age_10', 'age_20', 'age_30', 'age_40', 'age_50', 'age_60_plus']),
           unnest([age_10, age_20, age_30, age_40, age_50, age_60_plus])
    FROM once
    WHERE COLUMNS('^age_') >= 0
)
SELECT area_id, base_hour, dimension, band, sum(n)::BIGINT AS people,
       sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY area_id, base_hour, dimension), 0) AS share
FROM bands
GROUP BY area_id, base_hour, dimension, band
