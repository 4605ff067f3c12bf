WITH ride AS (
    SELECT passenger_id, route_id AS taken_route_id, trip_date, hour_of_day
    FROM ${counted_tickets} JOIN ${trip_calendar} USING (trip_id)
    WHERE trip_date IS NOT NULL AND start_time IS NOT NULL
), habit AS (
    SELECT passenger_id, first(taken_route_id ORDER BY rides DESC, taken_route_id) AS route_id
    FROM (SELECT passenger_id, taken_route_id, count(*) AS rides FROM ride GROUP BY ALL)
    GROUP BY ALL
)
SELECT route_id AS usual_route_id, taken_route_id, count(*) FILTER (is_late) AS shifted_rides,
    count(DISTINCT passenger_id) FILTER (is_late) AS shifted_passengers, count(*) AS all_rides
FROM ride
JOIN habit USING (passenger_id)
LEFT JOIN ${slot_totals} USING (route_id, trip_date, hour_of_day)
WHERE route_id != taken_route_id
GROUP BY ALL
HAVING shifted_rides > 0
