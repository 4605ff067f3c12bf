SELECT duty.person_role AS role, schedule_date, concat(first_name, ' ', last_name) AS staff_name,
    phone, code_name AS shift_name, code_list.start_time AS shift_from,
    code_list.end_time AS shift_to, trip_id, route_name, registration_number
FROM ${schedules} AS duty
JOIN person USING (person_id)
JOIN code_list ON kind = 'shift' AND code_id = shift_id
JOIN trip USING (trip_id)
JOIN route USING (route_id)
JOIN vehicle USING (vehicle_id)
WHERE duty.person_role IN ('DRIVER', 'CONDUCTOR')
