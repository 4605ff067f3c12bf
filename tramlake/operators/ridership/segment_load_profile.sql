WITH visit AS (
    SELECT stop_time_id, trip_id, stop_id, vehicle_id,
        row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_time_id) AS nth
    FROM stop_time JOIN trip USING (trip_id)
    WHERE stop_sequence IS NOT NULL
), boarded AS (
    SELECT ticket_id, trip_id, end_stop_id, min(nth) AS boards
    FROM ${counted_tickets} JOIN visit USING (trip_id)
    WHERE stop_id = start_stop_id
    GROUP BY ALL
), ride AS (
    SELECT ticket_id, trip_id, boards, min(nth) AS leaves
    FROM boarded JOIN visit USING (trip_id)
    WHERE stop_id = end_stop_id AND nth > boards
    GROUP BY ALL
), counted AS (
    SELECT stop_time_id, trip_id, stop_id, vehicle_id, count(*) FILTER (boards = nth) AS boardings,
        count(*) FILTER (leaves = nth) AS alightings,
        count(*) FILTER (boards <= nth AND nth < leaves) AS on_board
    FROM visit LEFT JOIN ride USING (trip_id)
    GROUP BY ALL
)
SELECT counted.* EXCLUDE (vehicle_id), if(capacity > 0, 100 * on_board / capacity, NULL) AS load_pct
FROM counted LEFT JOIN vehicle USING (vehicle_id)
