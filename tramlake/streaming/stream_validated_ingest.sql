-- For the ticket feed, whose ids do not repeat.
WITH code AS (SELECT kind || code_id AS known FROM code_list),
platform AS (SELECT vehicle_type_id || '/' || stop_id AS known FROM stops)
SELECT ticket_id, CASE
    WHEN length(ticket_id) > 50 THEN 'TOO_LONG ticket_id'
    WHEN status NOT IN ('VALID', 'USED', 'EXPIRED', 'CANCELLED', 'REFUNDED')
        THEN 'NOT_ALLOWED status'
    WHEN price < 0 THEN 'OUT_OF_RANGE price'
    WHEN passenger_id NOT IN (SELECT person_id FROM person WHERE person_role = 'PASSENGER')
        THEN 'UNKNOWN passenger_id'
    WHEN trip_id NOT IN (SELECT trip_id FROM trip) THEN 'UNKNOWN trip_id'
    WHEN 'ticket_type' || ticket_type_id NOT IN (FROM code) THEN 'UNKNOWN ticket_type_id'
    WHEN 'fare_rule' || fare_rule_id NOT IN (FROM code) THEN 'UNKNOWN fare_rule_id'
    WHEN 'discount' || discount_id NOT IN (FROM code) THEN 'UNKNOWN discount_id'
    WHEN start_stop_vt || '/' || start_stop_id NOT IN (FROM platform) THEN 'UNKNOWN start_stop_id'
    WHEN end_stop_vt || '/' || end_stop_id NOT IN (FROM platform) THEN 'UNKNOWN end_stop_id'
    WHEN len([1 FOR p IN payments IF p IS NOT NULL AND p.payment_id IS NULL]) > 0
        THEN 'MISSING payments.payment_id'
    WHEN len([1 FOR p IN payments IF p IS NOT NULL AND p.amount IS NULL]) > 0
        THEN 'MISSING payments.amount'
    WHEN len([1 FOR p IN payments
        IF p.payment_method NOT IN ('CASH', 'CARD', 'CONTACTLESS', 'MOBILE', 'ONLINE', 'VOUCHER')]) > 0
        THEN 'NOT_ALLOWED payments.payment_method'
    WHEN len([1 FOR p IN payments
        IF p.payment_status NOT IN ('PENDING', 'COMPLETED', 'FAILED', 'REFUNDED', 'CANCELLED')]) > 0
        THEN 'NOT_ALLOWED payments.payment_status'
    WHEN len([1 FOR p IN payments IF p.amount <= 0]) > 0 THEN 'OUT_OF_RANGE payments.amount'
    ELSE 'ACCEPTED'
END AS outcome
FROM ticket
