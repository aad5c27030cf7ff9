SELECT * REPLACE (
    trim(vessel_name, ' ') AS vessel_name, trim(design_type, ' ') AS design_type, trim(hull_type, ' ') AS hull_type,
    trim(owner, ' ') AS owner, trim(ship_category, ' ') AS ship_category
)
FROM raw_registry
