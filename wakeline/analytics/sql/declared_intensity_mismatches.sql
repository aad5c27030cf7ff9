WITH reports AS (
    SELECT imo_number, reporting_period, verifier_name, annual_average_co2_kg_per_nm AS declared_kg_per_nm,
           total_co2_emissions_mt * 1000 / distance_travelled_nm AS computed_kg_per_nm,
           a_total_fuel_consumption_mt * 1000 / distance_travelled_nm AS fuel
    FROM raw_emissions
    WHERE imo_number IS NOT NULL AND total_co2_emissions_mt > 0 AND distance_travelled_nm > 0
)
SELECT * EXCLUDE (fuel), (fuel > 0 AND abs(declared_kg_per_nm - fuel) <= 0.05 * fuel) IS TRUE AS looks_like_fuel
FROM reports
WHERE abs(declared_kg_per_nm - computed_kg_per_nm) > 0.05 * computed_kg_per_nm
