-- needs: valid_positions
SELECT DISTINCT ON (mmsi, date_trunc('minute', received_at))
       mmsi, imo_number, trim(vessel_name, ' ') AS vessel_name, ship_type AS ship_type_code, latitude, longitude,
       speed_knots, course, heading, trim(destination, ' ') AS destination, navigation_status, received_at, loaded_at
FROM valid_positions
ORDER BY received_at DESC, seq DESC
