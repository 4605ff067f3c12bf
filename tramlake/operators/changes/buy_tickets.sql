WITH alone AS (
    SELECT *, CASE
        WHEN has_ticket THEN 'ID_TAKEN'
        WHEN NOT has_passenger THEN 'UNKNOWN_PASSENGER'
        WHEN NOT has_trip THEN 'UNKNOWN_TRIP'
        WHEN ticket_id IS NULL OR length(ticket_id) > 50 THEN 'BAD_VALUE'
        WHEN NOT has_type THEN 'UNKNOWN_TICKET_TYPE'
        WHEN fare_rule_id IS NOT NULL AND NOT has_fare THEN 'UNKNOWN_FARE_RULE'
        WHEN discount_id IS NOT NULL AND NOT has_discount THEN 'UNKNOWN_DISCOUNT'
    END AS fault
    FROM ${known_references}
    WHERE request_type = 'buy_ticket'
), judged AS (
    SELECT request_id, ticket_id, passenger_id, trip_id, if(
        EXISTS (FROM alone AS other WHERE other.fault IS NULL
            AND other.ticket_id = alone.ticket_id AND other.request_id < alone.request_id),
        'ID_TAKEN', coalesce(fault, 'ACCEPTED')) AS outcome
    FROM alone
), issued AS (
    SELECT request_id, 'VALID' AS status, DATE '2024-03-15' AS purchase_date, corrected_price
    FROM judged JOIN ${request_fares} USING (request_id)
    WHERE outcome = 'ACCEPTED'
)
SELECT * FROM judged LEFT JOIN issued USING (request_id)
