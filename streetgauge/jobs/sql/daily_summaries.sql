SELECT city_id, reading_at::DATE AS summary_date, sensor_type_id,
       (round((sum(reading_value) * 10000)::HUGEINT / count(*))::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_value,
       min(reading_value) AS min_value, max(reading_value) AS max_value, count(*) AS total_readings,
       count(*) FILTER (is_anomaly) AS total_anomalies
FROM sensor_reading JOIN sensor USING (sensor_id)
GROUP BY ALL
