WITH reported AS (
    SELECT trip_id, count(*) AS total_delay_records,
        sum(delay_minutes)::BIGINT AS total_delay_minutes,
        avg(delay_minutes) AS avg_delay_minutes, max(delay_minutes) AS max_delay_minutes,
        string_agg(DISTINCT delay_reason, '; ' ORDER BY delay_reason) AS delay_reasons
    FROM delay_log
    GROUP BY trip_id
)
SELECT trip_id, trip_date, route_name, registration_number, driver_name,
    reported.* EXCLUDE (trip_id)
FROM reported
JOIN trip USING (trip_id)
JOIN route USING (route_id)
JOIN vehicle USING (vehicle_id)
JOIN ${driver_info} USING (driver_id)
