-- Every trip with the calendar columns that the analytics group by.
SELECT *, month(trip_date)::INT AS month, year(trip_date)::INT AS year,
    floor(start_time / 3600)::INT AS hour_of_day,
    if(isodow(trip_date) > 5, 'WEEKEND', 'WORKDAY') AS day_type,
    CASE
        WHEN hour_of_day IS NULL OR hour_of_day < 7 OR hour_of_day > 22 THEN 'OFF_PEAK'
        WHEN hour_of_day <= 9 THEN 'MORNING_PEAK'
        WHEN hour_of_day <= 15 THEN 'MIDDAY'
        WHEN hour_of_day <= 18 THEN 'EVENING_PEAK'
        ELSE 'EVENING'
    END AS time_slot
FROM trip
