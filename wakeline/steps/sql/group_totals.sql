-- needs: stg_emissions
SELECT ship_type, reporting_period, round(sum(total_co2_emissions_mt::DECIMAL(28, 6)))::DOUBLE AS total_co2_mt,
       round(favg(total_co2_emissions_mt)::DECIMAL(38, 8), 1)::DOUBLE AS avg_co2_mt
FROM stg_emissions
GROUP BY ALL
