SELECT * EXCLUDE (avg_temp_staged, avg_max_temp_staged, avg_min_temp_staged) FROM weather
