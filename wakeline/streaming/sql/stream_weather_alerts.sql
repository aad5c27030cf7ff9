-- needs: timed_reports, nearest_forecasts
SELECT seq, mmsi, received_at, latitude, longitude, forecast_time, wave_height_m, sea_state
FROM timed_reports JOIN nearest_forecasts USING (latitude, longitude)
WHERE report_hour = date_trunc('hour', received_at) AND wave_height_m >= 4
