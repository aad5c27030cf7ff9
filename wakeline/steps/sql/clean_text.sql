SELECT destination, regexp_replace(destination, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cleaned FROM raw_positions
