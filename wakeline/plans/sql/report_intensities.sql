-- needs: stg_emissions
-- Quotients are rounded in whole millionths, so that halves are exact.
WITH reports AS (
    SELECT *, round(total_co2_emissions_mt * 1e6)::HUGEINT AS co2,
           round(total_fuel_consumption_mt * 1e6)::HUGEINT AS fuel,
           if(distance_travelled_nm > 0, round(distance_travelled_nm * 1e6)::HUGEINT, NULL) AS miles,
           if(deadweight_tonnes > 0, round(deadweight_tonnes * 1e6)::HUGEINT, NULL) AS tonnes
    FROM stg_emissions
)
SELECT * EXCLUDE (co2, fuel, miles, tonnes),
       ((2 * co2 * 100000 + miles) // (2 * miles)) / 1e2 AS co2_kg_per_nm,
       ((2 * co2 * 10000000000000000 + miles * tonnes) // (2 * miles * tonnes)) / 1e4 AS co2_g_per_dwt_nm,
       sign(fuel) * ((2 * abs(fuel) * 100000 + miles) // (2 * miles)) / 1e2 AS fuel_kg_per_nm
FROM reports
