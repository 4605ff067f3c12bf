WITH label(table_name, column_name, row_key, content, allowed) AS (
    SELECT 'vehicle', 'status', vehicle_id, status,
        'ACTIVE INACTIVE MAINTENANCE DECOMMISSIONED' FROM vehicle
    UNION ALL SELECT 'person', 'status', person_id, status,
        'ACTIVE INACTIVE ON_LEAVE TERMINATED' FROM person
    UNION ALL SELECT 'person', 'passenger_type', person_id, passenger_type,
        'REGULAR STUDENT SENIOR DISABLED CHILD' FROM person
    UNION ALL SELECT 'person', 'passes.status', person_id, status,
        'ACTIVE EXPIRED SUSPENDED CANCELLED' FROM ${passes}
    UNION ALL SELECT 'person', 'passes.pass_type', person_id, pass_type,
        'DAILY WEEKLY MONTHLY ANNUAL STUDENT SENIOR' FROM ${passes}
    UNION ALL SELECT 'person', 'discounts.status', person_id, status,
        'ACTIVE EXPIRED REVOKED PENDING' FROM ${discounts}
    UNION ALL SELECT 'person', 'complaints.status', person_id, status,
        'OPEN IN_PROGRESS RESOLVED CLOSED REJECTED' FROM ${complaints}
    UNION ALL SELECT 'person', 'notifications.status', person_id, status,
        'PENDING SENT FAILED READ' FROM ${notifications}
    UNION ALL SELECT 'person', 'notifications.notification_type', person_id, notification_type,
        'GENERAL DELAY CANCELLATION PROMO REMINDER ALERT' FROM ${notifications}
    UNION ALL SELECT 'trip', 'status', trip_id, status,
        'SCHEDULED IN_PROGRESS COMPLETED CANCELLED DELAYED' FROM trip
    UNION ALL SELECT 'ticket', 'status', ticket_id, status,
        'VALID USED EXPIRED CANCELLED REFUNDED' FROM ticket
    UNION ALL SELECT 'ticket', 'payments.payment_method', ticket_id, payment_method,
        'CASH CARD CONTACTLESS MOBILE ONLINE VOUCHER' FROM ${payments}
    UNION ALL SELECT 'ticket', 'payments.payment_status', ticket_id, payment_status,
        'PENDING COMPLETED FAILED REFUNDED CANCELLED' FROM ${payments}
    UNION ALL SELECT DISTINCT 'vehicle_log', 'occupancy_status', vehicle_log_id::TEXT, occupancy_status,
        'EMPTY MANY_SEATS_AVAILABLE FEW_SEATS_AVAILABLE STANDING_ROOM_ONLY CRUSHED_STANDING_ONLY FULL NOT_ACCEPTING_PASSENGERS'
    FROM vehicle_log
    UNION ALL SELECT DISTINCT 'vehicle_log', 'congestion_level', vehicle_log_id::TEXT, congestion_level,
        'RUNNING_SMOOTHLY STOP_AND_GO CONGESTION SEVERE_CONGESTION' FROM vehicle_log
)
SELECT table_name, column_name, row_key, count(*) AS violations
FROM label
WHERE NOT list_contains(string_split(allowed, ' '), content)
GROUP BY ALL
