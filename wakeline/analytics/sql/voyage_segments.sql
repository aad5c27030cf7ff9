-- needs: motion_runs
SELECT mmsi, min(received_at) AS started_at, max(received_at) AS ended_at,
       arg_min(latitude, received_at) AS start_latitude, arg_min(longitude, received_at) AS start_longitude,
       arg_max(latitude, received_at) AS end_latitude, arg_max(longitude, received_at) AS end_longitude,
       count(*) AS fix_count, sum(miles) FILTER (NOT opens) AS distance_nm, avg(speed_knots) AS avg_speed_knots
FROM motion_runs
WHERE moving
GROUP BY mmsi, run
HAVING count(*) >= 2
