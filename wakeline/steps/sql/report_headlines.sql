-- needs: stg_emissions
SELECT imo_number, vessel_name, ship_type, reporting_period, total_co2_emissions_mt FROM stg_emissions
