-- needs: report_intensities, stg_registry
SELECT imo_number, e.vessel_name, ship_type, reporting_period, r.imo_number IS NOT NULL AS is_registry_design,
       ifnull(design_type, 'Unknown') AS design_type, ifnull(hull_type, 'Conventional') AS hull_type,
       has_x_bow IS TRUE AS has_x_bow, ship_category, total_co2_emissions_mt, total_fuel_consumption_mt,
       distance_travelled_nm, time_at_sea_hours, average_speed_knots, deadweight_tonnes, gross_tonnage, eeoi,
       co2_kg_per_nm, co2_g_per_dwt_nm, fuel_kg_per_nm,
       percent_rank() OVER (
           PARTITION BY ship_type, reporting_period
           ORDER BY if(co2_kg_per_nm IS NULL, NULL, total_co2_emissions_mt / distance_travelled_nm) NULLS LAST
       ) AS efficiency_rank_pct
FROM report_intensities e LEFT JOIN stg_registry r USING (imo_number)
