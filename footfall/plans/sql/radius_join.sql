-- uses: pairs_in_range
SELECT place_id, area_id, min(metres) AS distance_m, count(*) AS n_pairs FROM pairs_in_range GROUP BY ALL
