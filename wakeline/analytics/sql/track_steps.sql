-- needs: fixes
WITH paired AS (
    SELECT *, lag(received_at) OVER track AS was_at, lag(latitude) OVER track AS was_lat,
           lag(longitude) OVER track AS was_lon
    FROM fixes
    WINDOW track AS (PARTITION BY mmsi ORDER BY received_at)
)
SELECT *, date_diff('second', was_at, received_at) AS elapsed,
       2 * 3440.065 * asin(sqrt(sin(radians(latitude - was_lat) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(was_lat)) * sin(radians(longitude - was_lon) / 2) ^ 2)) AS miles,
       elapsed <= 1800 AND miles * 3600 / elapsed <= 60 AS is_leg
FROM paired
