-- Without city_json, whose spelling is free.
SELECT city_id, count(sensor_id) AS sensor_count, count(reading_id) AS reporting_count,
       max(reading_at) AS newest_reading_at
FROM city LEFT JOIN (FROM ${named_sensors} WHERE is_active) USING (city_id)
LEFT JOIN ${latest_readings} USING (sensor_id)
GROUP BY city_id
