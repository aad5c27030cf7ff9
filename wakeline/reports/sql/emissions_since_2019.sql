-- needs: vessel_efficiency
SELECT imo_number, reporting_period,
       dense_rank() OVER (PARTITION BY imo_number ORDER BY reporting_period)::INTEGER AS year_no,
       total_co2_emissions_mt, total_fuel_consumption_mt, distance_travelled_nm, time_at_sea_hours, average_speed_knots,
       co2_kg_per_nm, fuel_kg_per_nm, eeoi, efficiency_rank_pct
FROM vessel_efficiency
WHERE reporting_period >= 2019
