SELECT person_id AS passenger_id, concat(first_name, ' ', last_name) AS passenger_name
FROM person
WHERE person_role = 'PASSENGER'
