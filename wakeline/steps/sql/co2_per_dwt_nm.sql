-- needs: report_intensities
SELECT total_co2_emissions_mt, distance_travelled_nm, deadweight_tonnes, co2_g_per_dwt_nm FROM report_intensities
