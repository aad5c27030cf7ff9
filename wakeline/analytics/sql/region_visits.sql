-- needs: regional_fixes
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY received_at)
              - row_number() OVER (PARTITION BY mmsi, region ORDER BY received_at) AS island
    FROM regional_fixes
)
SELECT mmsi, min(received_at) AS entered_at, max(received_at) AS last_seen_at, region,
       lag(region) OVER (PARTITION BY mmsi ORDER BY min(received_at)) AS previous_region, count(*) AS fix_count
FROM islands
GROUP BY mmsi, region, island
