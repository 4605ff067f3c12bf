-- Measures every position against every segment of its shape.
WITH segment AS (
    SELECT shape_id, points[greatest(nth - 1, 1)] AS a, points[nth] AS b
    FROM (SELECT *, unnest(range(1, point_count + 1)) AS nth FROM ${shape_polylines})
), fix AS (
    SELECT DISTINCT vehicle_log_id, trip_id, shape_id, latitude::DOUBLE AS lat,
        longitude::DOUBLE AS lon, 111195 * cos(radians(latitude)) AS degree_east
    FROM vehicle_log JOIN trip USING (trip_id)
    WHERE NOT (latitude = 0 AND longitude = 0)
), plane AS (
    SELECT vehicle_log_id, trip_id, shape_id,
        (a[2] - lon) * degree_east AS x1, (a[1] - lat) * 111195 AS y1,
        (b[2] - lon) * degree_east AS x2, (b[1] - lat) * 111195 AS y2
    FROM fix JOIN segment USING (shape_id)
), nearest AS (
    SELECT vehicle_log_id, trip_id, shape_id, min(CASE
        WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 * x1 + y1 * y1)
        WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 * x2 + y2 * y2)
        ELSE abs(x1 * (y2 - y1) - y1 * (x2 - x1)) / sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))
    END) AS metres
    FROM plane
    GROUP BY ALL
)
SELECT trip_id, shape_id, count(*) AS positions, count(*) FILTER (metres > 150) AS off_route_positions,
    avg(metres) AS avg_distance_m, max(metres) AS max_distance_m
FROM nearest
GROUP BY ALL
