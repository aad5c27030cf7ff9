-- needs: vessel_voyages
SELECT mmsi, received_at, voyage_date, imo_number, latitude, longitude, speed_knots, wave_height_m, wind_speed_ms,
       sea_state
FROM vessel_voyages
