-- needs: stg_emissions
SELECT ship_type, reporting_period, round(median(total_co2_emissions_mt)::DECIMAL(38, 8), 2)::DOUBLE AS median_co2_mt
FROM stg_emissions
GROUP BY ALL
