-- Without json_line, whose spelling is free.
SELECT sensor_id, sensor_code, city_name, sensor_type, unit, latest_value, last_reading_at,
       coalesce(latest_is_anomaly, false) AS is_anomaly, active_alerts, sensor_status AS status, is_active
FROM ${sensor_status} WHERE sensor_status IN ('OFFLINE', 'ALERT')
