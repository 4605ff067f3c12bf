WITH pair AS (
    SELECT start_stop_id AS from_stop_id, end_stop_id AS to_stop_id, day_type, count(*) AS journeys,
        count(DISTINCT passenger_id) AS riders, sum(price)::DECIMAL(18, 2) AS revenue
    FROM ${counted_tickets} JOIN ${trip_calendar} USING (trip_id)
    WHERE EXISTS (FROM stops WHERE stop_id = start_stop_id AND stops.vehicle_type_id = start_stop_vt)
        AND EXISTS (FROM stops WHERE stop_id = end_stop_id AND stops.vehicle_type_id = end_stop_vt)
    GROUP BY ALL
)
SELECT *, journeys / sum(journeys) OVER origin AS share,
    (row_number() OVER (origin ORDER BY journeys DESC, to_stop_id))::INT AS destination_rank
FROM pair
WINDOW origin AS (PARTITION BY from_stop_id, day_type)
