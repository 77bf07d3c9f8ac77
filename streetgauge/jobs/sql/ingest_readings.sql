-- Without reading_id, which may be any unused number.
WITH measured AS (
    SELECT message_id, sensor_id, reading_value, coalesce(device_at, enqueued_at) AS reading_at
    FROM ${checked_deliveries} WHERE outcome = 'accepted'
    UNION ALL
    SELECT NULL, sensor_id, reading_value, reading_at FROM sensor_reading
)
SELECT message_id, sensor_id, reading_value, reading_at, is_anomaly,
       is_anomaly AND ${anomaly_alert_type} IS NOT NULL AS alert_raised
FROM ${three_sigma_verdicts} WHERE message_id IS NOT NULL
