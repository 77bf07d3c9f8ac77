WITH checked AS ${checked_elements}, measured AS (
    SELECT payload_id, sensor_id, reading_value, reading_at FROM checked WHERE outcome = 'accepted'
    UNION ALL
    SELECT NULL, sensor_id, reading_value, reading_at FROM sensor_reading
), outcomes AS (
    SELECT payload_id, outcome FROM checked
    UNION ALL
    SELECT payload_id, 'anomaly' FROM ${three_sigma_verdicts} WHERE is_anomaly
)
SELECT payload_id,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[\s\p{Z}]*') THEN 'blank'
            WHEN json_type(IF(json_valid(body), body, '0')) <> 'ARRAY' THEN 'malformed'
            WHEN bool_or(outcome = 'rejected') THEN 'partial' ELSE 'ok' END AS status,
       count(*) FILTER (outcome = 'accepted') AS success_count, count(*) FILTER (outcome = 'rejected') AS failure_count,
       count(*) FILTER (outcome = 'skipped') AS skipped_count, count(*) FILTER (outcome = 'anomaly') AS anomaly_count,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS processed_at
FROM bulk_payloads LEFT JOIN outcomes USING (payload_id)
GROUP BY payload_id, body
