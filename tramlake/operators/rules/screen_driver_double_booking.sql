SELECT person_id AS driver_id, schedule_id, trip_id, schedule_date,
    if(schedule_date IS NULL OR row_number() OVER same_day = 1, 'ACCEPTED', 'DOUBLE_BOOKED') AS outcome
FROM ${schedules}
WHERE person_role = 'DRIVER'
WINDOW same_day AS (
    PARTITION BY person_id, schedule_date ORDER BY schedule_id NULLS LAST, trip_id NULLS LAST)
