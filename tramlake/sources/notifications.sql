-- One row per entry of person.notifications.
SELECT person_id, person_role, unnest(entry)
FROM (SELECT person_id, person_role, unnest(notifications) AS entry FROM person)
WHERE entry IS NOT NULL
