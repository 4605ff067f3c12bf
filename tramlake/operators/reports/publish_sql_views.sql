SELECT 'vw_active_trips' AS view_name, count(*) AS row_count FROM ${active_trips}
UNION ALL SELECT 'vw_route_timetable', count(*) FROM ${route_timetable}
UNION ALL SELECT 'vw_vehicle_current_location', count(*) FROM ${vehicle_current_location}
UNION ALL SELECT 'vw_staff_schedule', count(*) FROM ${staff_schedule}
UNION ALL SELECT 'vw_upcoming_trips_by_stop', count(*) FROM ${upcoming_trips_by_stop}
UNION ALL SELECT 'vw_ticket_details', count(*) FROM ${ticket_details}
UNION ALL SELECT 'vw_tickets_basic', count(*) FROM ${tickets_basic}
UNION ALL SELECT 'vw_passenger_notifications', count(*) FROM ${passenger_notifications}
UNION ALL SELECT 'vw_passenger_active_passes', count(*) FROM ${passenger_active_passes}
UNION ALL SELECT 'vw_trip_delays', count(*) FROM ${trip_delays}
UNION ALL SELECT 'vw_revenue_by_route', count(*) FROM ${revenue_by_route}
UNION ALL SELECT 'vw_passenger_complaints', count(*) FROM ${passenger_complaints}
UNION ALL SELECT 'vw_vehicle_occupancy_stats', count(*) FROM ${vehicle_occupancy_stats}
UNION ALL SELECT 'vw_fuel_consumption', count(*) FROM ${fuel_consumption}
