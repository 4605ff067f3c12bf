WITH sold AS (
    SELECT trip_id, count(*) AS tickets, sum(price) AS fares FROM ${counted_tickets} GROUP BY ALL
), late AS (
    SELECT trip_id, sum(delay_minutes) AS total, avg(delay_minutes) AS mean
    FROM delay_log GROUP BY ALL
), aboard AS (
    SELECT trip_id, 100 * sum(passenger_count) / (count(passenger_count) * capacity) AS mean,
        max(100 * passenger_count::BIGINT / capacity) AS peak
    FROM trip JOIN vehicle USING (vehicle_id) JOIN capacity_log USING (trip_id)
    WHERE capacity != 0
    GROUP BY trip_id, capacity
)
SELECT trip_id, route_id, route_name, vehicle_id, driver_id, trip_date, month, year, hour_of_day,
    day_type, time_slot, run.status AS trip_status, coalesce(tickets, 0) AS passengers,
    fares::DECIMAL(28, 2) AS revenue, coalesce(late.total, 0)::BIGINT AS total_delay_min,
    coalesce(late.mean, 0) AS avg_delay_min, coalesce(aboard.mean, 0) AS avg_occupancy_pct,
    coalesce(peak, 0) AS max_occupancy_pct
FROM ${trip_calendar} AS run
JOIN route USING (route_id)
JOIN vehicle USING (vehicle_id)
LEFT JOIN sold USING (trip_id)
LEFT JOIN late USING (trip_id)
LEFT JOIN aboard USING (trip_id)
