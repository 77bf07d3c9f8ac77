-- Means to 6 places of a relation called "measured", which the including statement defines.
SELECT city_id, sensor_type_id, date_trunc('hour', reading_at) AS hour_bucket,
       (round((sum(reading_value) * 1000000)::HUGEINT / count(*))::BIGINT * 0.000001)::DECIMAL(24, 6) AS hourly_avg,
       min(reading_value) AS hourly_min, max(reading_value) AS hourly_max, count(*) AS reading_count,
       count(*) FILTER (is_anomaly) AS anomaly_count
FROM measured JOIN sensor USING (sensor_id)
GROUP BY ALL
