-- uses: pairs_in_range
SELECT place_id, place_name, base_date, base_hour, sum(people)::BIGINT AS population_500m
FROM pairs_in_range GROUP BY ALL
