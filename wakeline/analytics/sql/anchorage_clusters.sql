-- needs: fixes
WITH RECURSIVE still AS (
    SELECT mmsi, [floor(latitude * 64)::INTEGER, floor(longitude * 64)::INTEGER] AS cell
    FROM fixes
    WHERE speed_knots >= 0 AND speed_knots < 0.5
),
dense AS (SELECT cell, count(*) AS fix_count FROM still GROUP BY cell HAVING count(*) >= 5),
touching AS (
    SELECT a.cell AS one, b.cell AS other FROM dense a, dense b
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reached(home, other) AS (
    SELECT cell, cell FROM dense UNION SELECT home, t.other FROM reached r JOIN touching t ON t.one = r.other
)
SELECT home[1] AS cell_lat, home[2] AS cell_lon, fix_count, min(other)[1] AS cluster_lat, min(other)[2] AS cluster_lon,
       count(DISTINCT other) AS cluster_cells, count(DISTINCT mmsi) AS cluster_vessels
FROM reached JOIN dense ON dense.cell = home JOIN still ON still.cell = other
GROUP BY home, fix_count
