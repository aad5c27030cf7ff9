-- needs: vessel_voyages
SELECT received_at::DATE AS traffic_date, floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
       count(*) AS position_count, count(*) - count(sea_state) AS no_forecast_count,
       count(sea_state) - count(wave_height_m) AS no_waves_count
FROM vessel_voyages
WHERE received_at IS NOT NULL
GROUP BY ALL
HAVING count(wave_height_m) < count(*)
