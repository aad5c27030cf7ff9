-- needs: valid_positions, forecast_hours
-- Every place and hour that was reported, compared with every forecast of that hour.
WITH places AS (
    SELECT DISTINCT latitude, longitude, date_trunc('hour', received_at) AS report_hour FROM valid_positions
)
SELECT DISTINCT ON (p.latitude, p.longitude, p.report_hour)
       p.*, forecast_time, w.latitude AS forecast_latitude, w.longitude AS forecast_longitude,
       wave_height_m, wind_speed_ms, wind_speed_knots, sea_state, water_temperature_c
FROM places p JOIN forecast_hours w USING (report_hour)
WHERE abs(p.latitude - w.latitude) < 2 AND abs(p.longitude - w.longitude) < 2
ORDER BY abs(p.latitude - w.latitude) + abs(p.longitude - w.longitude), abs(shift), forecast_time, w.latitude,
         w.longitude, wave_height_m NULLS LAST, wind_speed_ms NULLS LAST, water_temperature_c NULLS LAST
