-- needs: fixes
WITH paired AS (
    SELECT *, speed_knots >= 0.5 AS moving, lag(latitude) OVER track AS was_lat, lag(longitude) OVER track AS was_lon,
           (moving = lag(speed_knots >= 0.5) OVER track
            AND date_diff('second', lag(received_at) OVER track, received_at) <= 1800) IS NOT TRUE AS opens
    FROM fixes
    WHERE speed_knots >= 0 AND speed_knots < 102.3
    WINDOW track AS (PARTITION BY mmsi ORDER BY received_at)
)
SELECT *, sum(opens::INTEGER) OVER (PARTITION BY mmsi ORDER BY received_at) AS run,
       2 * 3440.065 * asin(sqrt(sin(radians(latitude - was_lat) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(was_lat)) * sin(radians(longitude - was_lon) / 2) ^ 2)) AS miles
FROM paired
