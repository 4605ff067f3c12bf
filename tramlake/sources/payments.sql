-- One row per entry of ticket.payments.
SELECT ticket_id, unnest(entry)
FROM (SELECT ticket_id, unnest(payments) AS entry FROM ticket)
WHERE entry IS NOT NULL
