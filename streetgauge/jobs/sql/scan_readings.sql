SELECT reading_id, sensor_id, sensor_code, city_id, city_name, sensor_type, unit, reading_value, reading_at,
       reading_at::DATE AS reading_date, hour(reading_at)::INT AS reading_hour, is_anomaly, raw_payload
FROM sensor_reading JOIN ${named_sensors} USING (sensor_id)
