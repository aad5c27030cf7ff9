-- needs: vessel_voyages, stg_registry
WITH moving AS (
    SELECT mmsi, sea_state, speed_knots, speed_knots / avg(speed_knots) OVER (PARTITION BY mmsi) AS share_of_own,
           ifnull((SELECT min(hull_type) FROM stg_registry r WHERE r.imo_number = v.imo_number), 'Conventional')
               AS hull_type
    FROM vessel_voyages v
    WHERE speed_knots >= 0.5 AND speed_knots < 102.3 AND sea_state IS NOT NULL
)
SELECT hull_type, sea_state, count(*) AS position_count, count(DISTINCT mmsi) AS vessel_count,
       avg(speed_knots) AS avg_speed_knots, avg(share_of_own) AS avg_relative_speed
FROM moving
GROUP BY ALL
