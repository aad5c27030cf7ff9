SELECT * FROM raw_emissions WHERE imo_number IS NOT NULL AND total_co2_emissions_mt > 0
