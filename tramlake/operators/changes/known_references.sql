-- Every request once, with whether each thing that it names exists.
SELECT DISTINCT *,
    EXISTS (FROM trip WHERE trip.trip_id = request.trip_id) AS has_trip,
    EXISTS (FROM route WHERE route.route_id = request.route_id) AS has_route,
    EXISTS (FROM vehicle WHERE vehicle.vehicle_id = request.vehicle_id) AS has_vehicle,
    EXISTS (FROM ticket WHERE ticket.ticket_id = request.ticket_id) AS has_ticket,
    EXISTS (FROM stops WHERE stops.stop_id = request.stop_id) AS has_stop,
    EXISTS (FROM stops WHERE stops.stop_id = request.stop_id AND vehicle_type_id = stop_vt)
        AS has_platform,
    EXISTS (FROM person WHERE person_role = 'DRIVER' AND person_id = driver_id) AS has_driver,
    EXISTS (FROM person WHERE person_role = 'OFFICER' AND person_id = officer_id) AS has_officer,
    EXISTS (FROM person WHERE person_role = 'PASSENGER' AND person_id = passenger_id)
        AS has_passenger,
    EXISTS (FROM code_list WHERE kind = 'ticket_type' AND code_id = ticket_type_id) AS has_type,
    EXISTS (FROM code_list WHERE kind = 'fare_rule' AND code_id = fare_rule_id) AS has_fare,
    EXISTS (FROM code_list WHERE kind = 'discount' AND code_id = discount_id) AS has_discount,
    EXISTS (FROM code_list WHERE kind = 'shift' AND code_id = shift_id) AS has_shift
FROM request_log AS request
