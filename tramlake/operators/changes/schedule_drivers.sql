WITH alone AS (
    SELECT *, CASE
        WHEN NOT has_driver THEN 'UNKNOWN_DRIVER'
        WHEN NOT has_trip THEN 'UNKNOWN_TRIP'
        WHEN NOT has_shift THEN 'UNKNOWN_SHIFT'
        WHEN EXISTS (FROM ${schedules} AS duty
            WHERE person_id = driver_id AND duty.schedule_date = request.schedule_date)
            THEN 'ALREADY_SCHEDULED'
    END AS fault, coalesce(shift_start > shift_end, false) AS reversed
    FROM ${known_references} AS request
    WHERE request_type = 'schedule_driver'
), judged AS (
    SELECT request_id, driver_id, trip_id, shift_id, schedule_date, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (FROM alone AS other WHERE other.fault IS NULL AND NOT other.reversed
            AND other.driver_id = alone.driver_id AND other.schedule_date = alone.schedule_date
            AND other.request_id < alone.request_id) THEN 'ALREADY_SCHEDULED'
        WHEN reversed THEN 'BAD_PERIOD'
        ELSE 'ACCEPTED'
    END AS outcome
    FROM alone
), added AS (
    SELECT request_id,
        (SELECT coalesce(max(schedule_id), 0) FROM ${schedules})
            + row_number() OVER (ORDER BY request_id) AS schedule_id
    FROM judged WHERE outcome = 'ACCEPTED'
)
SELECT * FROM judged LEFT JOIN added USING (request_id)
