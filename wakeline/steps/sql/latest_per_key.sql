-- needs: report_headlines
SELECT DISTINCT ON (imo_number) * FROM report_headlines
ORDER BY reporting_period DESC NULLS FIRST, vessel_name, ship_type, total_co2_emissions_mt
