-- Really pairs each trip's tickets with its passenger counts, which the job only multiplies out.
WITH paired AS (
    SELECT trip_id, count(ticket_id) AS boardings, sum(passenger_count) AS load_sum,
        count(passenger_count) AS load_values
    FROM trip LEFT JOIN ticket USING (trip_id) LEFT JOIN capacity_log USING (trip_id)
    GROUP BY trip_id
), visit AS (
    SELECT stop_id, stop_name, departure_time, paired.*
    FROM paired JOIN stop_time USING (trip_id) JOIN stops USING (stop_id)
)
SELECT * FROM ${demand_of_visits}
