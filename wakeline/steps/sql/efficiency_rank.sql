-- needs: stg_emissions
SELECT imo_number, vessel_name, ship_type, reporting_period, total_co2_emissions_mt,
       percent_rank() OVER (
           PARTITION BY ship_type, reporting_period
           ORDER BY if(distance_travelled_nm > 0, total_co2_emissions_mt / distance_travelled_nm, NULL) NULLS LAST
       ) AS efficiency_rank_pct
FROM stg_emissions
