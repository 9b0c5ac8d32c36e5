-- uses: factor_levels, adjustment_factors, index_hours
SELECT place_id, place_name, base_date, base_hour, popularity_index, product(f.multiplier) AS multiplier,
       greatest(0, least(100, popularity_index / product(f.multiplier))) AS adjusted_index
FROM factor_levels JOIN adjustment_factors f USING (factor, level)
GROUP BY place_id, place_name, base_date, base_hour, popularity_index
UNION ALL
SELECT place_id, place_name, base_date, base_hour, popularity_index, NULL, NULL
FROM index_hours
WHERE place_id IS NULL OR popularity_index IS NULL
