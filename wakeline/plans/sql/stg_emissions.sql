SELECT imo_number, trim(vessel_name, ' ') AS vessel_name, trim(ship_type, ' ') AS ship_type, reporting_period,
       trim(technical_efficiency, ' ') AS technical_efficiency, trim(port_of_registry, ' ') AS port_of_registry,
       total_co2_emissions_mt, co2_emissions_on_laden_voyages_mt AS co2_emissions_laden_mt,
       co2_emissions_between_ms_ports_mt AS co2_between_eu_ports_mt, co2_emissions_at_berth_mt AS co2_at_berth_mt,
       a_total_fuel_consumption_mt AS total_fuel_consumption_mt, fuel_consumption_at_berth_mt AS fuel_at_berth_mt,
       distance_travelled_nm, time_at_sea_hours, average_speed_knots, deadweight_tonnes, gross_tonnage,
       annual_average_eeoi AS eeoi, annual_average_co2_kg_per_nm AS co2_per_nm_kg,
       monitoring_method_a, monitoring_method_b, monitoring_method_c, monitoring_method_d, loaded_at
FROM raw_emissions
WHERE imo_number IS NOT NULL AND total_co2_emissions_mt > 0
