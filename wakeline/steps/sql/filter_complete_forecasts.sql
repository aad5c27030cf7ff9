SELECT * FROM raw_weather WHERE forecast_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
