-- One row per entry of person.passes.
SELECT person_id, person_role, unnest(entry)
FROM (SELECT person_id, person_role, unnest(passes) AS entry FROM person)
WHERE entry IS NOT NULL
