WITH RECURSIVE radios AS (
    SELECT DISTINCT mmsi, imo_number FROM raw_positions WHERE regexp_full_match(mmsi, '[0-9]{9}')
),
links AS (SELECT * FROM radios WHERE regexp_full_match(imo_number, '[0-9]{7}')),
reached(mmsi, other) AS (
    SELECT mmsi, mmsi FROM radios
    UNION
    SELECT r.mmsi, b.mmsi FROM reached r JOIN links a ON a.mmsi = r.other JOIN links b ON b.imo_number = a.imo_number
)
SELECT r.mmsi, min(other) AS group_id, count(DISTINCT other) AS mmsi_count, count(DISTINCT imo_number) AS imo_count
FROM reached r LEFT JOIN links l ON l.mmsi = r.other
GROUP BY r.mmsi
