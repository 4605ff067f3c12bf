WITH balance AS (
    SELECT ticket_id, trip_id, if(status IN ('CANCELLED', 'REFUNDED'), 0, price)::DECIMAL(18, 2) AS due,
        (SELECT coalesce(sum(amount), 0) FROM ${payments} AS payment
            WHERE payment.ticket_id = ticket.ticket_id
                AND payment_status = 'COMPLETED')::DECIMAL(18, 2) AS paid
    FROM ticket
    WHERE status IS NOT NULL
)
SELECT ticket_id, route_id, due, paid, (paid - due)::DECIMAL(18, 2) AS difference,
    CASE WHEN due IS NULL THEN 'UNPRICED' WHEN paid > due THEN 'OVERPAID'
        WHEN paid = 0 THEN 'UNPAID' ELSE 'UNDERPAID' END AS finding
FROM balance LEFT JOIN trip USING (trip_id)
WHERE due IS DISTINCT FROM paid
