WITH deliveries AS ${checked_deliveries}, measured AS (
    SELECT message_id, sensor_id, reading_value, enqueued_at AS reading_at FROM deliveries WHERE outcome = 'accepted'
    UNION ALL
    SELECT NULL, sensor_id, reading_value, reading_at FROM sensor_reading
)
SELECT message_id, 'accepted' AS outcome, sensor_id, reading_value, reading_at, is_anomaly,
       IF(is_anomaly, upper_limit, NULL) AS threshold_value
FROM ${three_sigma_verdicts} WHERE message_id IS NOT NULL
UNION ALL
SELECT message_id, outcome, NULL, NULL, NULL, NULL, NULL FROM deliveries WHERE outcome <> 'accepted'
