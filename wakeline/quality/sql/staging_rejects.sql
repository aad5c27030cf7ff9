WITH positions AS (
    SELECT *, CASE WHEN mmsi IS NULL THEN 'no_mmsi' WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                   WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS reason
    FROM raw_positions
),
outcomes AS (
    SELECT 'raw_emissions' AS source,
           CASE WHEN imo_number IS NULL THEN 'no_imo' WHEN total_co2_emissions_mt IS NULL THEN 'no_co2'
                WHEN total_co2_emissions_mt <= 0 THEN 'co2_not_positive' ELSE 'kept' END AS outcome
    FROM raw_emissions
    UNION ALL
    SELECT 'raw_weather', CASE WHEN forecast_time IS NULL THEN 'no_time'
                               WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' ELSE 'kept' END
    FROM raw_weather
    UNION ALL
    SELECT 'raw_positions', ifnull(
        reason, if(row_number() OVER (PARTITION BY reason, mmsi, date_trunc('minute', received_at)) = 1, 'kept',
            'thinned')
    )
    FROM positions
)
SELECT source, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
