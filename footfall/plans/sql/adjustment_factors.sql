-- uses: factor_levels
WITH overall AS (SELECT avg(popularity_index) AS mean FROM factor_levels WHERE factor = 'event')
SELECT factor, level, count(*) AS n_rows, avg(popularity_index) AS mean_index,
       if(mean_index > 0 AND mean > 0, mean_index / mean, 1) AS multiplier
FROM factor_levels, overall
GROUP BY factor, level, mean
