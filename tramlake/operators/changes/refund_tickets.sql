WITH asked AS (
    SELECT DISTINCT request_id, ticket_id FROM request_log WHERE request_type = 'refund_ticket'
), repaid AS (
    SELECT request_id, passenger_id, price AS amount,
        (SELECT count(*) FROM ${payments} AS paid WHERE paid.ticket_id = ticket.ticket_id)
            AS payments_refunded
    FROM (SELECT ticket_id, min(request_id) AS request_id FROM asked GROUP BY ALL)
    JOIN ticket USING (ticket_id)
    WHERE status = 'VALID'
)
SELECT request_id, ticket_id, if(passenger_id IS NULL, 'NOT_VALID', 'ACCEPTED') AS outcome,
    passenger_id, amount, payments_refunded
FROM asked LEFT JOIN repaid USING (request_id)
