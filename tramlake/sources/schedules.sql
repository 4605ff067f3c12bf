-- One row per entry of person.schedules.
SELECT person_id, person_role, unnest(entry)
FROM (SELECT person_id, person_role, unnest(schedules) AS entry FROM person)
WHERE entry IS NOT NULL
