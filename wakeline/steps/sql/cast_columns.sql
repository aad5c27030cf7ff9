SELECT seq, mmsi, imo_number, trim(vessel_name, ' ') AS vessel_name, ship_type AS ship_type_code, latitude, longitude,
       speed_knots, course, heading, trim(destination, ' ') AS destination, navigation_status, received_at, loaded_at
FROM raw_positions
