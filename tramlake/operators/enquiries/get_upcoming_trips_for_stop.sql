SELECT stop_id, route_name, departure_time, trip_headsign AS headsign, status
FROM ${remaining_departures}
WHERE stop_id IN (SELECT stop_id FROM request_log WHERE request_type = 'find_departures')
