-- One row per entry of person.complaints.
SELECT person_id, person_role, unnest(entry)
FROM (SELECT person_id, person_role, unnest(complaints) AS entry FROM person)
WHERE entry IS NOT NULL
