-- needs: timed_reports
WITH paired AS (
    SELECT *, lag(r) OVER (PARTITION BY mmsi ORDER BY received_at, seq) AS was FROM timed_reports r
)
SELECT seq, was.seq AS previous_seq, mmsi, received_at,
       date_diff('second', was.received_at, received_at) AS elapsed_seconds,
       2 * 3440.065 * asin(sqrt(sin(radians(latitude - was.latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(was.latitude)) * sin(radians(longitude - was.longitude) / 2) ^ 2))
           AS distance_nm
FROM paired
WHERE distance_nm > 1 AND distance_nm > elapsed_seconds / 60
