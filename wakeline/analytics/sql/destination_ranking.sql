-- needs: fixes
WITH counts AS (
    SELECT received_at::DATE AS traffic_date,
           translate(destination, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS port,
           count(DISTINCT mmsi) AS vessel_count, count(*) AS fix_count
    FROM fixes
    WHERE destination <> ''
    GROUP BY ALL
)
SELECT traffic_date, row_number() OVER (PARTITION BY traffic_date ORDER BY vessel_count DESC, port)::INTEGER AS place,
       port AS destination, vessel_count, fix_count
FROM counts
QUALIFY place <= 10
