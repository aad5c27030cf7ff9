SELECT * FROM raw_registry
