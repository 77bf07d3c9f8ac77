-- Without part_json, whose spelling is free.
WITH listed AS (
    SELECT *, (row_number() OVER (PARTITION BY city_id ORDER BY sensor_id) + 19) // 20 AS part
    FROM city LEFT JOIN (FROM ${named_sensors} WHERE is_active) USING (city_id)
    LEFT JOIN ${latest_readings} USING (sensor_id)
)
SELECT city_id, part::INT AS part_number, (max(part) OVER (PARTITION BY city_id))::INT AS part_count,
       count(sensor_id) AS sensor_count, count(reading_id) AS reporting_count, min(sensor_id) AS first_sensor_id,
       max(sensor_id) AS last_sensor_id, max(reading_at) AS newest_reading_at
FROM listed
GROUP BY city_id, part
