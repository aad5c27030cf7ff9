-- needs: report_intensities
SELECT total_fuel_consumption_mt, distance_travelled_nm, fuel_kg_per_nm FROM report_intensities
