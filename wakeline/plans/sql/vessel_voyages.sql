-- needs: stg_positions, nearest_forecasts
SELECT p.* EXCLUDE (loaded_at), received_at::DATE::TIMESTAMP AS voyage_date,
       wave_height_m, wind_speed_ms, wind_speed_knots, sea_state, water_temperature_c
FROM stg_positions p
LEFT JOIN nearest_forecasts n
  ON n.latitude = p.latitude AND n.longitude = p.longitude AND report_hour = date_trunc('hour', received_at)
