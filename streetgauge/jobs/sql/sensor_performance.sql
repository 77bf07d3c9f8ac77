SELECT sensor_code, sensor_type AS metric_type, city_name, country_name, date_trunc('hour', reading_at) AS hour_bucket,
       (round((sum(reading_value) * 1000000)::HUGEINT / count(*))::BIGINT * 0.000001)::DECIMAL(24, 6) AS avg_value,
       max(reading_value) AS peak_value, count(*) AS total_packets, count(*) FILTER (is_anomaly) AS anomalies, unit
FROM sensor_reading JOIN ${named_sensors} USING (sensor_id) JOIN country USING (country_id)
GROUP BY sensor_id, sensor_code, sensor_type, city_name, country_name, hour_bucket, unit
ORDER BY hour_bucket DESC, sensor_code, sensor_id LIMIT 100
