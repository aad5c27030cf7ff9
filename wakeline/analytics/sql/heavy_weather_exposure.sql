-- needs: vessel_voyages
WITH timed AS (
    SELECT *, least(1800, ifnull(
               date_diff('second', received_at, lead(received_at) OVER (PARTITION BY mmsi ORDER BY received_at)), 0
           )) AS lasts
    FROM vessel_voyages
    WHERE received_at IS NOT NULL
)
SELECT mmsi, sum(lasts)::BIGINT AS observed_seconds,
       sum(if(wave_height_m IS NULL, 0, lasts))::BIGINT AS covered_seconds,
       sum(if(wave_height_m >= 4, lasts, 0))::BIGINT AS rough_seconds, max(wave_height_m) AS max_wave_height_m
FROM timed
GROUP BY mmsi
