-- needs: stg_positions
SELECT imo_number,
       row_number() OVER (PARTITION BY imo_number ORDER BY p.received_at DESC NULLS FIRST, mmsi)::INTEGER AS list_no,
       mmsi, vessel_name, latitude, longitude, speed_knots, course, heading, destination,
       strftime(p.received_at, '%Y-%m-%d %H:%M:%S') AS received_at
FROM stg_positions p
WHERE imo_number IS NOT NULL
QUALIFY list_no <= 100
