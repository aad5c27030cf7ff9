-- needs: fleet_overview, vessel_voyages, weather_conditions
SELECT 'stg_emissions' AS relation, 'staging' AS layer, count(*) AS row_count FROM stg_emissions
UNION ALL SELECT 'stg_positions', 'staging', count(*) FROM stg_positions
UNION ALL SELECT 'stg_weather', 'staging', count(*) FROM stg_weather
UNION ALL SELECT 'stg_registry', 'staging', count(*) FROM stg_registry
UNION ALL SELECT 'vessel_efficiency', 'marts', count(*) FROM vessel_efficiency
UNION ALL SELECT 'fleet_overview', 'marts', count(*) FROM fleet_overview
UNION ALL SELECT 'vessel_voyages', 'marts', count(*) FROM vessel_voyages
UNION ALL SELECT 'weather_conditions', 'marts', count(*) FROM weather_conditions
