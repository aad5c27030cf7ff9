-- needs: track_steps
WITH marks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, was_at) + INTERVAL 10 MINUTE, received_at,
           INTERVAL 10 MINUTE))
                  AS mark_time
    FROM track_steps
    WHERE elapsed <= 1800
),
placed AS (
    SELECT mmsi, mark_time, date_diff('second', was_at, mark_time) / elapsed AS progress,
           was_lat + (latitude - was_lat) * progress AS lat,
           was_lon + progress * (longitude - was_lon
                                 - if(abs(longitude - was_lon) > 180, 360 * sign(longitude - was_lon), 0)) AS lon
    FROM marks
)
SELECT mmsi, mark_time, lat AS latitude, lon - if(abs(lon) > 180, 360 * sign(lon), 0) AS longitude, true AS interpolated
FROM placed
UNION ALL
SELECT mmsi, received_at, latitude, longitude, false FROM fixes WHERE epoch(received_at) % 600 = 0
