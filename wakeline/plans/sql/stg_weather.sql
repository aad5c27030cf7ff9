-- needs: sea_states
SELECT latitude, longitude, forecast_time, forecast_time::DATE::TIMESTAMP AS forecast_date,
       wave_height_m, wave_direction_deg, wave_period_s, wind_speed_ms,
       round(wind_speed_ms::VARCHAR::DECIMAL(28, 18) * 1.94384, 1)::DOUBLE AS wind_speed_knots,
       wind_direction_deg, water_temperature_c, current_speed_ms, current_direction_deg,
       if(wave_height_m IS NULL, 'Unknown', (SELECT arg_min(label, below) FROM sea_states WHERE wave_height_m < below))
           AS sea_state,
       loaded_at
FROM raw_weather
WHERE forecast_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
