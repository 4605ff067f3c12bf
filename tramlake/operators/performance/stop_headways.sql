WITH departure AS (
    SELECT DISTINCT route_id, direction_id, stop_id, trip_date,
        departure_time::BIGINT + if(departure_time < start_time, 86400, 0) AS leaves
    FROM stop_time JOIN trip USING (trip_id)
    WHERE departure_time IS NOT NULL AND trip_date IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
), spaced AS (
    SELECT *, lead(leaves) OVER (
        PARTITION BY route_id, direction_id, stop_id, trip_date ORDER BY leaves) - leaves AS gap
    FROM departure
)
SELECT route_id, direction_id, stop_id, trip_date, count(*) AS departures, min(gap) AS min_headway_s,
    avg(gap) AS avg_headway_s, max(gap) AS max_headway_s
FROM spaced
GROUP BY ALL
HAVING departures >= 2
