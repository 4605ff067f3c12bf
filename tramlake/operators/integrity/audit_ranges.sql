WITH finding(table_name, column_name, row_key) AS (
    SELECT 'code_list', 'price', code_id::TEXT FROM code_list WHERE price < 0
    UNION ALL SELECT 'code_list', 'percentage', code_id::TEXT FROM code_list
    WHERE percentage < 0 OR percentage > 100
    UNION ALL SELECT 'vehicle', 'capacity', vehicle_id FROM vehicle WHERE capacity <= 0
    UNION ALL SELECT 'vehicle', 'fuel_logs.fuel_amount', vehicle_id FROM ${fuel_logs}
    WHERE fuel_amount <= 0
    UNION ALL SELECT 'vehicle', 'fuel_logs.fuel_cost', vehicle_id FROM ${fuel_logs}
    WHERE fuel_cost <= 0
    UNION ALL SELECT 'vehicle', 'fuel_logs.mileage', vehicle_id FROM ${fuel_logs} WHERE mileage < 0
    UNION ALL SELECT 'person', 'passes.price', person_id FROM ${passes} WHERE price < 0
    UNION ALL SELECT 'stop_time', 'stop_sequence', stop_time_id FROM stop_time WHERE stop_sequence < 0
    UNION ALL SELECT 'ticket', 'price', ticket_id FROM ticket WHERE price < 0
    UNION ALL SELECT 'ticket', 'payments.amount', ticket_id FROM ${payments} WHERE amount <= 0
    UNION ALL SELECT 'delay_log', 'delay_minutes', delay_id::TEXT FROM delay_log
    WHERE delay_minutes < 0
    UNION ALL SELECT 'capacity_log', 'passenger_count', capacity_log_id::TEXT FROM capacity_log
    WHERE passenger_count < 0
)
SELECT *, count(*) AS violations FROM finding GROUP BY ALL
