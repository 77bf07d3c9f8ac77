SELECT city_id, sensor_type_id, date_trunc('hour', reading_at) AS snapshot_hour,
       (round((sum(reading_value) * 10000)::HUGEINT / count(*))::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_value,
       min(reading_value) AS min_value, max(reading_value) AS max_value, count(*) AS reading_count,
       count(*) FILTER (is_anomaly) AS alert_count
FROM sensor_reading JOIN sensor USING (sensor_id)
GROUP BY ALL
