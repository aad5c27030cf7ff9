-- needs: ingest_positions
SELECT mmsi, received_at, seq, imo_number, latitude, longitude, speed_knots, course FROM ingest_positions
