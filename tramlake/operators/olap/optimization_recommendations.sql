SELECT route_name, month, hour_of_day, day_type, crowding.grouping_id, avg_occupancy,
    recommendation AS occupancy_recommendation, schedule_status AS delay_recommendation, avg_delay,
    if(avg_occupancy > 90,
        if(avg_delay > 10, 'FULL_REVISION', 'INCREASE_FREQUENCY'),
        if(avg_delay > 10, 'ADJUST_SCHEDULE', 'NO_URGENT_ACTION')) AS final_recommendation
FROM ${overcrowding_analysis} AS crowding
JOIN ${schedule_mismatch_corrected} USING (route_name, hour_of_day, day_type)
WHERE avg_occupancy > 60 OR avg_delay > 5
