-- What stream_log_intake returns, but for the generated ids.
WITH arrived AS (
    SELECT 'delay_log' AS table_name, delay_id AS source_id FROM delay_log
    UNION SELECT 'capacity_log', capacity_log_id FROM capacity_log
    UNION SELECT 'vehicle_log', vehicle_log_id FROM vehicle_log
), bad AS (
    SELECT table_name || row_key FROM ${audit_enums}
    UNION SELECT table_name || row_key FROM ${audit_ranges}
), dangling AS (
    SELECT table_name || row_key FROM ${audit_foreign_keys}
), told AS (
    SELECT 'delay_log' AS table_name, delay_log_id AS source_id, count(DISTINCT passenger_id) AS holders
    FROM ${stream_delay_notifications}
    WHERE passenger_id IN (SELECT person_id FROM person WHERE person_role = 'PASSENGER')
    GROUP BY ALL
)
SELECT table_name, source_id,
    CASE
        WHEN table_name || source_id IN (FROM bad) THEN 'BAD_VALUE'
        WHEN table_name || source_id IN (FROM dangling) THEN 'UNKNOWN_REFERENCE'
        ELSE 'ACCEPTED'
    END AS outcome,
    CASE
        WHEN table_name || source_id IN (FROM bad UNION FROM dangling) THEN 0
        ELSE coalesce(holders, 0)
    END AS notices
FROM arrived LEFT JOIN told USING (table_name, source_id)
