WITH run AS (SELECT * FROM ${trip_calendar} WHERE trip_date IS NOT NULL AND start_time IS NOT NULL),
item AS (
    SELECT trip_id, ticket_id FROM ${counted_tickets}
    UNION ALL BY NAME SELECT trip_id, delay_minutes FROM delay_log
)
SELECT route_id, trip_date, hour_of_day, avg(delay_minutes) AS avg_delay,
    count(ticket_id) AS actual_passengers, coalesce(avg(delay_minutes) > 10, false) AS is_late
FROM run LEFT JOIN item USING (trip_id)
GROUP BY ALL
