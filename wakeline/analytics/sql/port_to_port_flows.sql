-- needs: port_stops
WITH RECURSIVE stops AS (SELECT *, [floor(latitude * 8), floor(longitude * 8)]::INTEGER[] AS cell FROM port_stops),
cells AS (SELECT DISTINCT cell FROM stops),
reached(home, other) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT home, cell FROM reached, cells WHERE abs(cell[1] - other[1]) <= 1 AND abs(cell[2] - other[2]) <= 1
),
calls AS (
    SELECT mmsi, port, lag(port) OVER track AS origin, latitude, longitude,
           lag(latitude) OVER track AS was_lat, lag(longitude) OVER track AS was_lon,
           date_diff('second', lag(departed_at) OVER track, arrived_at) / 3600 AS hours
    FROM stops JOIN (SELECT home AS cell, min(other) AS port FROM reached GROUP BY home) USING (cell)
    WINDOW track AS (PARTITION BY mmsi ORDER BY arrived_at)
)
SELECT origin[1] AS from_cell_lat, origin[2] AS from_cell_lon, port[1] AS to_cell_lat, port[2] AS to_cell_lon,
       count(*) AS passage_count, count(DISTINCT mmsi) AS vessel_count, avg(hours) AS avg_hours
FROM calls
WHERE origin <> port
  AND 2 * 3440.065 * asin(sqrt(sin(radians(latitude - was_lat) / 2) ^ 2
      + cos(radians(latitude)) * cos(radians(was_lat)) * sin(radians(longitude - was_lon) / 2) ^ 2)) <= 60 * hours
GROUP BY ALL
