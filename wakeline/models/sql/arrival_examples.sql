-- needs: motion_runs, voyage_segments, port_stops
SELECT fix.mmsi, fix.received_at, min(stop.arrived_at) AS arrived_at
FROM voyage_segments voyage
JOIN port_stops stop ON stop.mmsi = voyage.mmsi AND date_diff('second', ended_at, stop.arrived_at) BETWEEN 1 AND 1800
JOIN motion_runs fix ON fix.mmsi = voyage.mmsi AND fix.received_at BETWEEN started_at AND ended_at
GROUP BY ALL
