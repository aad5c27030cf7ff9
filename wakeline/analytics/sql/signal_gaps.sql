-- needs: track_steps
SELECT mmsi, was_at AS silent_from, received_at AS silent_to, elapsed AS gap_seconds, was_lat AS last_latitude,
       was_lon AS last_longitude, miles AS distance_nm
FROM track_steps
WHERE elapsed > 1800
