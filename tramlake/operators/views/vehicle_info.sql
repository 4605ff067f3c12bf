SELECT vehicle_id, registration_number, model, code_name AS vehicle_type, status AS vehicle_status
FROM vehicle LEFT JOIN code_list ON kind = 'vehicle_type' AND code_id = vehicle_type_id
