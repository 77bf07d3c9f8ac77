-- The sensor that accepts readings for each code.
SELECT upper(rtrim(sensor_code, ' ')) AS code, min(sensor_id) AS sensor_id FROM sensor WHERE is_active GROUP BY ALL
