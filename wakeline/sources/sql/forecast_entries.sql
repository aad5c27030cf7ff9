WITH series AS (
    SELECT * EXCLUDE (payload),
           json_extract(if(json_valid(payload), payload, NULL), '$.properties.timeseries[*]') AS entries
    FROM forecast_responses
),
steps AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM series
),
opened AS (
    SELECT *, regexp_replace(entry ->> 'time', '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS time_text,
           entry -> '$.data.instant.details' AS details
    FROM steps
)
SELECT response_id, entry_no::INTEGER AS entry_no, latitude, longitude,
       if(regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
          make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ))), NULL) AS forecast_time,
       try_cast((details -> 'sea_surface_wave_height')::VARCHAR AS DOUBLE) AS wave_height_m,
       try_cast((details -> 'sea_surface_wave_from_direction')::VARCHAR AS DOUBLE) AS wave_direction_deg,
       try_cast((details -> 'sea_surface_wave_period_at_variance_spectral_density_maximum')::VARCHAR AS DOUBLE)
           AS wave_period_s,
       try_cast((details -> 'wind_speed')::VARCHAR AS DOUBLE) AS wind_speed_ms,
       try_cast((details -> 'wind_from_direction')::VARCHAR AS DOUBLE) AS wind_direction_deg,
       try_cast((details -> 'sea_water_temperature')::VARCHAR AS DOUBLE) AS water_temperature_c,
       try_cast((details -> 'sea_water_speed')::VARCHAR AS DOUBLE) AS current_speed_ms,
       try_cast((details -> 'sea_water_to_direction')::VARCHAR AS DOUBLE) AS current_direction_deg,
       fetched_at
FROM opened
