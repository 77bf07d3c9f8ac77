SELECT sensor_id, sensor_code, city_id, city_name, sensor_type, unit, latest_value, last_reading_at,
       latest_is_anomaly, active_alerts, sensor_status, is_active
FROM ${named_sensors} JOIN ${sensor_states} USING (sensor_id)
