-- needs: stg_weather, fetched_forecasts
SELECT latitude, longitude, forecast_time, wave_height_m, wave_direction_deg, wave_period_s, wind_speed_ms,
       wind_direction_deg, water_temperature_c, current_speed_ms, current_direction_deg, fetched_at,
       count(*) OVER same AS version_count
FROM (SELECT * FROM stg_weather UNION ALL BY NAME SELECT * FROM fetched_forecasts)
WINDOW same AS (PARTITION BY latitude, longitude, forecast_time)
QUALIFY 1 = row_number() OVER (
    same ORDER BY fetched_at DESC, response_id DESC, entry_no DESC, loaded_at DESC, wave_height_m DESC,
    wave_direction_deg DESC, wave_period_s DESC, wind_speed_ms DESC, wind_direction_deg DESC, water_temperature_c DESC,
    current_speed_ms DESC, current_direction_deg DESC
)
