SELECT imo_number, count(*) FILTER (source = 'report') AS report_rows,
       count(*) FILTER (source = 'position') AS position_rows,
       count(*) FILTER (source = 'registry') AS registry_rows, count(DISTINCT mmsi) AS mmsi_count,
       max(reporting_period) AS last_reporting_period, max(received_at) AS last_received_at
FROM (
    SELECT 'report' AS source, imo_number, reporting_period FROM raw_emissions
    UNION ALL BY NAME SELECT 'position' AS source, imo_number, mmsi, received_at FROM raw_positions
    UNION ALL BY NAME SELECT 'registry' AS source, imo_number FROM raw_registry
)
WHERE regexp_full_match(imo_number, '[0-9]{7}')
GROUP BY imo_number
