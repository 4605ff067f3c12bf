SELECT ticket_id, passenger_id, trip_id, code_name AS ticket_type, ticket.price, status,
    purchase_date
FROM ticket JOIN code_list ON kind = 'ticket_type' AND code_id = ticket_type_id
