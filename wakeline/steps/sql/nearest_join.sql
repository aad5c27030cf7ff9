-- needs: fixes, nearest_forecasts
SELECT mmsi, received_at, f.latitude, f.longitude, forecast_time, forecast_latitude, forecast_longitude
FROM fixes f
LEFT JOIN nearest_forecasts n
  ON n.latitude = f.latitude AND n.longitude = f.longitude AND report_hour = date_trunc('hour', received_at)
