-- needs: fixes
WITH moving AS (
    SELECT *, date_trunc('minute', received_at) AS minute_start
    FROM fixes WHERE speed_knots >= 0.5 AND speed_knots < 102.3
),
pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.minute_start,
           2 * 3440.065 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * sin(radians(a.longitude - b.longitude) / 2) ^ 2)))
               AS miles
    FROM moving a JOIN moving b ON a.minute_start = b.minute_start AND a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, minute_start::DATE AS encounter_date, count(*) AS minute_count,
       min(minute_start) AS first_minute,
       min(miles) AS min_distance_nm
FROM pairs
WHERE miles <= 0.5
GROUP BY ALL
