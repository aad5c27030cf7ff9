-- needs: port_stops, anchorage_clusters
WITH days AS (
    SELECT cluster_lat AS port_lat, cluster_lon AS port_lon, mmsi, arrived_at, departed_at, at_anchor,
           unnest(range(date_trunc('day', arrived_at)::TIMESTAMP, departed_at, INTERVAL 1 DAY)) AS midnight
    FROM port_stops JOIN anchorage_clusters ON cell_lat = floor(latitude * 64) AND cell_lon = floor(longitude * 64)
),
stays AS (
    SELECT *, greatest(arrived_at, midnight) AS since, least(departed_at, midnight + INTERVAL 1 DAY) AS until FROM days
),
crowds AS (
    SELECT *, date_diff('second', since, until) AS stayed,
           (SELECT count(*) FROM stays other
            WHERE other.port_lat = own.port_lat AND other.port_lon = own.port_lon
              AND other.since <= own.since AND own.since < other.until) AS present
    FROM stays own
)
SELECT port_lat, port_lon, midnight::DATE AS port_date, count(*) FILTER (arrived_at >= midnight) AS arrival_count,
       count(DISTINCT mmsi) AS vessel_count, sum(if(at_anchor, stayed, 0))::BIGINT AS anchor_seconds,
       sum(if(at_anchor, 0, stayed))::BIGINT AS berth_seconds, max(present) AS peak_vessels,
       first(since ORDER BY present DESC, since) AS peak_at
FROM crowds
GROUP BY ALL
