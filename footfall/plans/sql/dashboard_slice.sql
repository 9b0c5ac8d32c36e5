-- uses: index_hours
SELECT place_id, place_name, base_date, base_hour, day_of_week, population_nearby, popularity_index,
       CASE WHEN popularity_index >= 75 THEN 'very_high'
            WHEN popularity_index >= 50 THEN 'high'
            ELSE 'moderate' END AS band
FROM index_hours
WHERE base_date BETWEEN '2025-02-10' AND '2025-02-23' AND base_hour BETWEEN 11 AND 21
    AND regexp_matches(place_name, '광장|식당|카페') AND isodow(base_date) >= 5 AND popularity_index >= 25
