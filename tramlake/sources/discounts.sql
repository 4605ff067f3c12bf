-- One row per entry of person.discounts.
SELECT person_id, person_role, unnest(entry)
FROM (SELECT person_id, person_role, unnest(discounts) AS entry FROM person)
WHERE entry IS NOT NULL
