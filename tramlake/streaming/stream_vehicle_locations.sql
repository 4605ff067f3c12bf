SELECT * FROM ${vehicle_current_location}
