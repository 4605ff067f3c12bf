SELECT person_id AS driver_id, concat(first_name, ' ', last_name) AS driver_name, license_number
FROM person
WHERE person_role = 'DRIVER'
