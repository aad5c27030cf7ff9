SELECT imo_number, reporting_period, total_co2_emissions_mt FROM raw_emissions WHERE NOT total_co2_emissions_mt > 0
