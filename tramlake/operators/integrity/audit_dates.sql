WITH finding(table_name, column_name, row_key, rule) AS (
    SELECT 'code_list', 'valid_from', code_id::TEXT, 'BAD_PERIOD'
    FROM code_list WHERE valid_to < valid_from
    UNION ALL SELECT 'person', 'passes.start_date', person_id, 'BAD_PERIOD'
    FROM ${passes} WHERE end_date < start_date
    UNION ALL SELECT 'person', 'discounts.assigned_date', person_id, 'BAD_PERIOD'
    FROM ${discounts} WHERE expiry_date < assigned_date
    UNION ALL SELECT 'person', 'schedules.shift_start', person_id, 'BAD_PERIOD'
    FROM ${schedules} WHERE shift_end < shift_start
    UNION ALL SELECT 'person', 'date_of_birth', person_id, 'FUTURE_DATE'
    FROM person WHERE date_of_birth > DATE '2024-03-15'
    UNION ALL SELECT 'person', 'registration_date', person_id, 'FUTURE_DATE'
    FROM person WHERE registration_date > DATE '2024-03-15'
)
SELECT *, count(*) AS violations FROM finding GROUP BY ALL
