WITH measured AS (SELECT reading_id, sensor_id, reading_value, reading_at FROM sensor_reading)
SELECT reading_id, sensor_id, ${anomaly_alert_type} AS alert_type_id, reading_value AS trigger_value,
       upper_limit AS threshold_value, reading_at AS alert_raised_at, false AS is_resolved
FROM ${three_sigma_verdicts}
WHERE is_anomaly AND ${anomaly_alert_type} IS NOT NULL
