-- needs: vessel_efficiency
SELECT DISTINCT ON (imo_number) imo_number, vessel_name, ship_type, is_registry_design, has_x_bow, design_type,
       hull_type, ship_category, deadweight_tonnes, gross_tonnage
FROM vessel_efficiency
ORDER BY reporting_period DESC NULLS FIRST, vessel_name, ship_type, has_x_bow, design_type, hull_type, ship_category,
         deadweight_tonnes, gross_tonnage
