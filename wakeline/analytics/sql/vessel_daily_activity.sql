-- needs: track_steps
SELECT mmsi, received_at::DATE AS activity_date, count(*) AS fix_count,
       ifnull(sum(miles) FILTER (is_leg), 0) AS distance_nm,
       ifnull(sum(elapsed) FILTER (is_leg AND speed_knots >= 0.5 AND speed_knots < 102.3), 0)::BIGINT AS moving_seconds,
       max(speed_knots) FILTER (speed_knots >= 0 AND speed_knots < 102.3) AS max_speed_knots
FROM track_steps
GROUP BY ALL
