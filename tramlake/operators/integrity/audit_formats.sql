WITH text_value(table_name, column_name, row_key, bad_value, pattern) AS (
    SELECT 'person', 'email', person_id, email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
    FROM person
    UNION ALL SELECT 'person', 'phone', person_id, phone, '\+?[0-9[:space:]()-]{7,20}' FROM person
    UNION ALL SELECT 'person', 'license_number', person_id, license_number, '[A-Z0-9-]{3,30}'
    FROM person
    UNION ALL SELECT 'vehicle', 'registration_number', vehicle_id, registration_number,
        '[A-Z0-9[:space:]-]{2,20}'
    FROM vehicle
)
SELECT * EXCLUDE (pattern) FROM text_value WHERE NOT regexp_full_match(bad_value, pattern)
