-- needs: fixes, ingest_positions
WITH rivals AS (
    SELECT *, false AS is_new FROM fixes
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ingest_positions WHERE mmsi IS NOT NULL
)
SELECT mmsi, date_trunc('minute', received_at) AS minute_start, received_at, imo_number, vessel_name, latitude,
       longitude, speed_knots, destination,
       CASE WHEN NOT is_new
       THEN 'kept' WHEN bool_and(is_new) OVER same THEN 'inserted' ELSE 'updated' END AS merge_action
FROM rivals
WINDOW same AS (PARTITION BY mmsi, date_trunc('minute', received_at))
QUALIFY row_number() OVER (same ORDER BY received_at DESC, is_new DESC) = 1
