-- One row per entry of route.shape_points.
SELECT route_id, unnest(entry)
FROM (SELECT route_id, unnest(shape_points) AS entry FROM route)
WHERE entry IS NOT NULL
