-- needs: stg_emissions
SELECT total_co2_emissions_mt, round(total_co2_emissions_mt::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS rounded_mt
FROM stg_emissions
