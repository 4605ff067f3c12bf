-- One row per entry of stops.transfers.
SELECT stop_id, vehicle_type_id, unnest(entry)
FROM (SELECT stop_id, vehicle_type_id, unnest(transfers) AS entry FROM stops)
WHERE entry IS NOT NULL
