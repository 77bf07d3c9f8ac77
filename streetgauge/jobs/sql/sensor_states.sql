-- Every sensor's latest reading, open alerts and status.
SELECT sensor_id, reading_id AS latest_reading_id, reading_value AS latest_value, reading_at AS last_reading_at,
       is_anomaly AS latest_is_anomaly, coalesce(unresolved, 0) AS active_alerts,
       CASE WHEN reading_at IS NULL THEN 'OFFLINE' WHEN reading_at < '2024-01-30 23:45:00+00' THEN 'STALE'
            WHEN is_anomaly THEN 'ANOMALY' WHEN unresolved > 0 THEN 'ALERT' ELSE 'HEALTHY' END AS sensor_status
FROM sensor LEFT JOIN ${latest_readings} USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) FILTER (NOT is_resolved) AS unresolved FROM alert GROUP BY ALL) USING (sensor_id)
