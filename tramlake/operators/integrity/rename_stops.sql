WITH alone AS (
    SELECT request_id, stop_id, stop_vt, new_stop_id, CASE
        WHEN NOT has_platform THEN 'UNKNOWN'
        WHEN new_stop_id IS NULL OR length(new_stop_id) > 50 THEN 'BAD_ID'
        WHEN EXISTS (FROM stops WHERE stops.stop_id = new_stop_id AND vehicle_type_id = stop_vt)
            THEN 'ID_TAKEN'
    END AS fault
    FROM ${known_references}
    WHERE request_type = 'rename_stop'
), judged AS (
    SELECT * EXCLUDE (fault), coalesce(fault, if(
        EXISTS (FROM alone AS other WHERE other.fault IS NULL
            AND other.request_id < alone.request_id AND other.stop_vt = alone.stop_vt
            AND (other.stop_id = alone.stop_id OR other.new_stop_id = alone.new_stop_id)),
        'CONFLICT', 'ACCEPTED')) AS outcome
    FROM alone
)
SELECT judged.*, if(outcome = 'ACCEPTED', coalesce(mentions, 0), 0) AS references_changed
FROM judged LEFT JOIN ${stop_mentions} USING (stop_id, stop_vt)
