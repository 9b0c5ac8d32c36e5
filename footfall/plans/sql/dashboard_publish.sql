-- uses: map_layer, grid_population, district_population, demographic_mix
WITH datasets AS (
    SELECT 'map_layer' AS dataset, place_id AS subject, base_date, base_hour, population_nearby AS n,
           popularity_index AS r
    FROM map_layer
    UNION ALL BY NAME
    SELECT 'grid_population' AS dataset, cell_x || ':' || cell_y AS subject, base_date, base_hour, population AS n
    FROM grid_population
    UNION ALL BY NAME
    SELECT 'district_population' AS dataset, district_id::VARCHAR AS subject, base_date, base_hour, population AS n
    FROM district_population
    UNION ALL BY NAME
    SELECT 'demographic_mix' AS dataset, area_id AS subject, dimension, band, base_hour, people AS n, share AS r
    FROM demographic_mix
), judged AS (
    SELECT *, coalesce(n BETWEEN 1 AND 9, false) AS suppressed FROM datasets
)
SELECT dataset, subject, band, base_date, base_hour, if(suppressed, NULL, n) AS people,
       if(bool_or(suppressed) OVER (PARTITION BY dataset, subject, base_hour, dimension), NULL, r) AS ratio, suppressed
FROM judged
