WITH judged AS (
    SELECT DISTINCT stop_id, stop_vt, by_source, CASE
        WHEN NOT has_platform THEN 'UNKNOWN'
        WHEN by_source['call'] > 0 OR by_source['transfer'] > 0 OR EXISTS (
            FROM ${transfers} AS own WHERE own.stop_id = request.stop_id
                AND own.vehicle_type_id = request.stop_vt) THEN 'BLOCKED'
        ELSE 'DELETED'
    END AS outcome
    FROM ${known_references} AS request LEFT JOIN ${stop_mentions} USING (stop_id, stop_vt)
    WHERE request_type = 'delete_stop' AND stop_id IS NOT NULL AND stop_vt IS NOT NULL
)
SELECT stop_id, stop_vt, outcome,
    coalesce(cleared['route'], 0)::BIGINT AS route_refs,
    coalesce(cleared['ticket'], 0)::BIGINT AS ticket_refs,
    coalesce(cleared['delay'], 0)::BIGINT AS delay_refs,
    coalesce(cleared['capacity'], 0)::BIGINT AS capacity_refs,
    coalesce(cleared['gps'], 0)::BIGINT AS gps_refs
FROM (SELECT *, if(outcome = 'DELETED', by_source, NULL) AS cleared FROM judged)
