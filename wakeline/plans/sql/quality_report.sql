-- needs: fleet_overview, vessel_voyages, weather_conditions
SELECT relation, check_name, column_name, failures, failures = 0 AS passed
FROM (
    SELECT 'stg_emissions', 'not_null', 'imo_number', count(*) - count(imo_number) FROM stg_emissions
    UNION ALL
    SELECT 'stg_emissions', 'not_null', 'reporting_period', count(*) - count(reporting_period) FROM stg_emissions
    UNION ALL
    SELECT 'stg_emissions', 'not_null', 'total_co2_emissions_mt', count(*) - count(total_co2_emissions_mt)
    FROM stg_emissions
    UNION ALL
    SELECT 'stg_emissions', 'positive_co2', 'total_co2_emissions_mt', count(*)
    FROM stg_emissions WHERE total_co2_emissions_mt <= 0
    UNION ALL
    SELECT 'stg_emissions', 'valid_imo', 'imo_number', count(*)
    FROM stg_emissions WHERE NOT regexp_full_match(imo_number, '[0-9]{7}|[+-][0-9]{6}')
    UNION ALL
    SELECT 'stg_positions', 'not_null', 'mmsi', count(*) - count(mmsi) FROM stg_positions
    UNION ALL
    SELECT 'stg_weather', 'not_null', 'forecast_time', count(*) - count(forecast_time) FROM stg_weather
    UNION ALL
    SELECT 'stg_weather', 'accepted_values', 'sea_state', count(DISTINCT sea_state) FROM stg_weather
    WHERE sea_state <> 'Unknown' AND sea_state NOT IN (SELECT label FROM sea_states)
    UNION ALL
    SELECT 'stg_registry', 'not_null', 'imo_number', count(*) - count(imo_number) FROM stg_registry
    UNION ALL
    SELECT 'stg_registry', 'not_null', 'has_x_bow', count(*) - count(has_x_bow) FROM stg_registry
    UNION ALL
    SELECT 'stg_registry', 'unique', 'imo_number', count(imo_number)
    FROM (SELECT imo_number FROM stg_registry GROUP BY imo_number HAVING count(*) > 1)
    UNION ALL
    SELECT 'vessel_efficiency', 'not_null', 'imo_number', count(*) - count(imo_number) FROM vessel_efficiency
    UNION ALL
    SELECT 'vessel_efficiency', 'not_null', 'reporting_period', count(*) - count(reporting_period)
    FROM vessel_efficiency
    UNION ALL
    SELECT 'fleet_overview', 'not_null', 'ship_type', count(*) - count(ship_type) FROM fleet_overview
    UNION ALL
    SELECT 'fleet_overview', 'not_null', 'reporting_period', count(*) - count(reporting_period) FROM fleet_overview
    UNION ALL
    SELECT 'vessel_voyages', 'not_null', 'mmsi', count(*) - count(mmsi) FROM vessel_voyages
    UNION ALL
    SELECT 'weather_conditions', 'not_null', 'region', count(*) - count(region) FROM weather_conditions
    UNION ALL
    SELECT 'weather_conditions', 'not_null', 'forecast_date', count(*) - count(forecast_date) FROM weather_conditions
) AS checks(relation, check_name, column_name, failures)
