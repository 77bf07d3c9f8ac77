SELECT event_id, event_at, metadata.sensor_code AS sensor_code, event_value, is_anomaly
FROM sensor_events
WHERE metadata.type = 'AIR_QUALITY' AND event_value <= 100 AND event_at >= '2024-01-15 00:00:00+00'
