SELECT area_id, lng, lat FROM dim_area WHERE abs(lng) <= 180 AND abs(lat) <= 90
