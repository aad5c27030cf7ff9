-- needs: stg_weather
WITH RECURSIVE blocks AS (
    SELECT date_trunc('hour', forecast_time) AS block_hour, floor(latitude / 2)::INTEGER AS cell_lat,
           floor(longitude / 2)::INTEGER AS cell_lon, max(wave_height_m) AS height
    FROM stg_weather
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND wave_height_m >= 4
    GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY block_hour, cell_lat, cell_lon) AS id FROM blocks),
touching AS (
    SELECT a.id AS one, b.id AS other FROM numbered a, numbered b
    WHERE abs(date_diff('hour', a.block_hour, b.block_hour)) <= 1
      AND abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
-- A storm's lowest block has no lower neighbour, so the search need only start from such blocks.
reached(origin, id) AS (
    SELECT one, one FROM touching GROUP BY one HAVING min(other) = one
    UNION
    SELECT origin, other FROM reached JOIN touching ON one = id
),
storms AS (SELECT id, min(origin) AS storm FROM reached GROUP BY id)
SELECT min(block_hour) AS first_hour, arg_min(cell_lat, id) AS cell_lat, arg_min(cell_lon, id) AS cell_lon,
       max(block_hour) AS last_hour, count(*) AS block_count, max(height) AS max_wave_height_m
FROM numbered JOIN storms USING (id)
GROUP BY storm
