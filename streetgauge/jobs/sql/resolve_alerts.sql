WITH applied AS (
    SELECT request_id, requested_at, coalesce(left(r.notes, 1000), a.notes) AS notes, sensor_code, type_name
    FROM resolve_requests r JOIN alert a USING (alert_id)
    LEFT JOIN sensor USING (sensor_id) LEFT JOIN alert_type USING (alert_type_id)
    WHERE NOT is_resolved
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY requested_at, request_id) = 1
)
SELECT request_id, alert_id, IF(applied.requested_at IS NULL, 'rejected', 'resolved') AS outcome,
       applied.requested_at AS alert_resolved_at, applied.notes, sensor_code, type_name AS alert_type
FROM resolve_requests LEFT JOIN applied USING (request_id)
