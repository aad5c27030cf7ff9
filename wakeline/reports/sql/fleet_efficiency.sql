-- needs: fleet_overview
SELECT row_number() OVER (ORDER BY reporting_period DESC NULLS FIRST, ship_type, hull_type) AS list_no,
       ship_type, hull_type, reporting_period, vessel_count, avg_co2_kg_per_nm, median_co2_kg_per_nm, total_co2_mt,
       avg_speed_knots, avg_eeoi
FROM fleet_overview
