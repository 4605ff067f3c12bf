-- Reads a relation named baseline, with the slots to compare the delayed ones with.
WITH usual AS (
    SELECT route_id, hour_of_day, sum(actual_passengers) AS riders, count(*) AS slots
    FROM baseline GROUP BY ALL
), compared AS (
    SELECT *, riders - actual_passengers * slots AS lost
    FROM ${slot_totals} LEFT JOIN usual USING (route_id, hour_of_day)
    WHERE is_late
)
SELECT route_id, trip_date, hour_of_day, route_name, avg_delay, actual_passengers,
    riders / slots AS avg_passengers_no_delay,
    ((sign(lost) * ((abs(lost) * 100000 // nullif(riders, 0) + 5) // 10))::BIGINT
        * 0.01)::DECIMAL(18, 2) AS passenger_drop_pct,
    if(lost > 20 * slots, 'PROBABLE_SHIFT', 'NORMAL') AS shift_status
FROM compared JOIN route USING (route_id)
