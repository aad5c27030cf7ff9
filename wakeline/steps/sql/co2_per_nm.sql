-- needs: report_intensities
SELECT total_co2_emissions_mt, distance_travelled_nm, co2_kg_per_nm FROM report_intensities
