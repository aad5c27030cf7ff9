-- needs: timed_reports
SELECT mmsi, min(received_at) OVER history AS first_seen_at, received_at AS last_seen_at, imo_number, latitude,
       longitude,
       speed_knots, navigation_status,
       last_value(nullif(trim(r.destination, ' '), '') IGNORE NULLS) OVER history AS destination
FROM timed_reports r
WINDOW history AS (PARTITION BY mmsi ORDER BY received_at, seq)
QUALIFY lead(seq) OVER history IS NULL
