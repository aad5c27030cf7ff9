-- needs: stg_weather
SELECT wind_speed_ms, wind_speed_knots FROM stg_weather
