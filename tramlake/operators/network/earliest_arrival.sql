WITH RECURSIVE hop AS (
    SELECT stop_id AS source, departure_time AS leaves, lead(stop_id) OVER along AS target,
        lead(arrival_time) OVER along AS arrives
    FROM stop_time JOIN trip USING (trip_id)
    WHERE trip_date = DATE '2024-03-15' AND status IS DISTINCT FROM 'CANCELLED'
        AND stop_sequence IS NOT NULL AND arrival_time IS NOT NULL AND departure_time IS NOT NULL
        AND stop_id IN (SELECT stop_id FROM stops)
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_time_id)
    QUALIFY arrives >= leaves
), reach(stop_id, origin_stop_id, reached_at) AS (
    (SELECT source, source, 21600 FROM hop GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION SELECT target, origin_stop_id, arrives
    FROM reach JOIN hop ON source = stop_id AND leaves >= reached_at
)
SELECT stop_id, origin_stop_id, min(reached_at) AS arrival_time, min(reached_at) - 21600 AS travel_s
FROM reach
GROUP BY ALL
