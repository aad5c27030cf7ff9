-- needs: motion_runs
SELECT mmsi, min(received_at) AS arrived_at, max(received_at) AS departed_at,
       arg_min(latitude, received_at) AS latitude,
       arg_min(longitude, received_at) AS longitude, count(*) AS fix_count,
       count(*) FILTER (navigation_status = 1) > count(*) / 2 AS at_anchor
FROM motion_runs
WHERE NOT moving
GROUP BY mmsi, run
HAVING date_diff('second', arrived_at, departed_at) >= 1200
