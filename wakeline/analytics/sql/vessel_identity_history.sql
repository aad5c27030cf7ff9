WITH filled AS (
    SELECT mmsi, received_at, seq,
           last_value(nullif(trim(imo_number, ' '), '') IGNORE NULLS) OVER reports AS imo,
           last_value(nullif(trim(vessel_name, ' '), '') IGNORE NULLS) OVER reports AS ship
    FROM (SELECT DISTINCT * FROM raw_positions WHERE mmsi IS NOT NULL AND received_at IS NOT NULL)
    WINDOW reports AS (PARTITION BY mmsi ORDER BY received_at, seq)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY received_at, seq) AS place,
           place - row_number() OVER (PARTITION BY mmsi, imo, ship ORDER BY received_at, seq) AS island
    FROM filled
)
SELECT mmsi, row_number() OVER versions AS version_no, imo AS imo_number, ship AS vessel_name,
       min(received_at) AS valid_from, lead(min(received_at)) OVER versions AS valid_to, count(*) AS report_count
FROM islands
GROUP BY mmsi, imo, ship, island
WINDOW versions AS (PARTITION BY mmsi ORDER BY min(place))
