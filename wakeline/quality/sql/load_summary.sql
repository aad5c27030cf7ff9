WITH stored AS (
    SELECT 'raw_emissions' AS source, loaded_at, imo_number AS subject FROM raw_emissions
    UNION ALL SELECT 'raw_positions', loaded_at, mmsi FROM raw_positions
    UNION ALL SELECT 'raw_weather', loaded_at, (latitude + 0.0) || ' ' || (longitude + 0.0) FROM raw_weather
    UNION ALL SELECT 'raw_registry', NULL, imo_number FROM raw_registry
),
lines AS (
    SELECT 'load' AS scope, source, loaded_at, count(*) AS row_count, count(DISTINCT subject) AS subject_count
    FROM stored WHERE loaded_at IS NOT NULL GROUP BY source, loaded_at
    UNION ALL
    SELECT 'source', listed, NULL, count(source), count(DISTINCT subject)
    FROM unnest(['raw_emissions', 'raw_positions', 'raw_weather', 'raw_registry']) AS sources(listed)
    LEFT JOIN stored ON source = listed GROUP BY listed
    UNION ALL
    SELECT 'total', NULL, NULL, count(*), NULL FROM stored
)
SELECT *, row_count > 0 AS success FROM lines
