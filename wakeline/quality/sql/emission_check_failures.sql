WITH classified AS (
    SELECT *, [
        if(imo_number IS NULL, 'imo_missing', NULL), if(reporting_period IS NULL, 'year_missing', NULL),
        if(total_co2_emissions_mt IS NULL, 'co2_missing', NULL),
        if(total_co2_emissions_mt <= 0, 'co2_not_positive', NULL),
        if(imo_number IS NOT NULL AND reporting_period IS NOT NULL
           AND count(*) OVER (PARTITION BY imo_number, reporting_period) > 1, 'repeated_vessel_year', NULL)
    ] AS broken
    FROM raw_emissions
)
SELECT * FROM (
    SELECT unnest(broken) AS check_name, imo_number, reporting_period, total_co2_emissions_mt, loaded_at FROM classified
)
WHERE check_name IS NOT NULL
