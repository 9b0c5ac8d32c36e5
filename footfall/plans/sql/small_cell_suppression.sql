SELECT area_id, source, base_time,
       CASE WHEN COLUMNS('^(population_total|.*male_count|age_.*)$') NOT BETWEEN 1 AND 9
            THEN COLUMNS('^(population_total|.*male_count|age_.*)$') END AS "\1",
       len([c FOR c IN [population_total, male_count, female_count, age_10, age_20, age_30, age_40, age_50, age_60_plus]
            IF c BETWEEN 1 AND 9])::INT AS n_suppressed,
       n_suppressed > 0 AS suppressed
FROM fact_population_hourly
