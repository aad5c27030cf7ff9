SELECT * FROM raw_positions WHERE mmsi IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
