WITH numbered AS (
    SELECT stop_time.*, stop_name, row_number() OVER (
        PARTITION BY trip_id, stop_id, stop_vt ORDER BY stop_sequence NULLS LAST, stop_time_id) AS nth
    FROM stop_time JOIN stops USING (stop_id)
    WHERE stop_vt = stops.vehicle_type_id
), boarding AS (
    SELECT trip_id, start_stop_id AS stop_id, start_stop_vt AS stop_vt, 1 AS nth, count(*) AS boardings
    FROM ${counted_tickets} GROUP BY ALL
), aboard AS (
    SELECT trip_id, stop_id, stop_vt, 1 AS nth, sum(passenger_count) AS load_sum,
        count(passenger_count) AS load_values
    FROM capacity_log GROUP BY ALL
), visit AS (
    SELECT *
    FROM numbered
    LEFT JOIN boarding USING (trip_id, stop_id, stop_vt, nth)
    LEFT JOIN aboard USING (trip_id, stop_id, stop_vt, nth)
)
SELECT * FROM ${demand_of_visits}
