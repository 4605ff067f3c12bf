SELECT ticket_id, passenger_name, sold_as.code_name AS ticket_type, ticket.price,
    reduction.code_name AS discount_name, reduction.percentage AS discount_percentage,
    (SELECT route_name FROM trip JOIN route USING (route_id)
        WHERE trip.trip_id = ticket.trip_id) AS route_name,
    (SELECT stop_name FROM stops
        WHERE stop_id = start_stop_id AND vehicle_type_id = start_stop_vt) AS from_stop,
    (SELECT stop_name FROM stops
        WHERE stop_id = end_stop_id AND vehicle_type_id = end_stop_vt) AS to_stop,
    purchase_date, status
FROM ticket
JOIN ${passenger_names} USING (passenger_id)
JOIN code_list AS sold_as ON sold_as.kind = 'ticket_type' AND sold_as.code_id = ticket_type_id
LEFT JOIN code_list AS reduction ON reduction.kind = 'discount' AND reduction.code_id = discount_id
