SELECT event_id, event_at, event_value, registry_id, description,
       city.code AS city_code, city.name AS city_name, city.country AS country_code,
       thresholds.warning AS warning, thresholds.critical AS critical, event_value > critical AS exceeded_critical
FROM sensor_events JOIN sensor_registry ON sensor_code = metadata.sensor_code
WHERE is_anomaly
