SELECT event_id, event_at, sensor_code, event_value, registry_id, city.name AS city_name,
       thresholds.critical AS critical
FROM sensor_events
JOIN (FROM sensor_registry QUALIFY registry_id = max(registry_id) OVER (PARTITION BY sensor_code))
    ON sensor_code = metadata.sensor_code
WHERE is_active AND event_value > thresholds.critical
