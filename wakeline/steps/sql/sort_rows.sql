-- needs: report_headlines
SELECT * FROM report_headlines
ORDER BY reporting_period DESC NULLS FIRST, ship_type, imo_number, vessel_name, total_co2_emissions_mt
