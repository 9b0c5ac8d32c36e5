-- uses: index_weather
SELECT place_id, place_name, base_date, base_hour, zone_id, observed_at, weather, temperature_c FROM index_weather
