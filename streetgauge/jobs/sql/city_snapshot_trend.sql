SELECT city_id, sensor_type_id, snapshot_hour, type_code AS sensor_type, unit, avg_value, min_value, max_value,
       reading_count, alert_count,
       (avg_value - lag(avg_value) OVER (PARTITION BY city_id, sensor_type_id ORDER BY snapshot_hour))::DECIMAL(20, 4)
           AS hoh_change
FROM ${hourly_snapshot} JOIN sensor_type USING (sensor_type_id)
WHERE snapshot_hour >= '2024-01-30 00:00:00+00'
