WITH measured AS (
    SELECT sensor_id, reading_value, reading_at, is_anomaly AS stored_flag FROM sensor_reading
    UNION ALL
    SELECT sensor_id, reading_value, coalesce(device_at, enqueued_at), NULL
    FROM ${checked_deliveries} WHERE outcome = 'accepted'
    UNION ALL
    SELECT sensor_id, reading_value, reading_at, NULL FROM ${checked_elements} WHERE outcome = 'accepted'
)
SELECT city_id, sensor_type_id, date_trunc('hour', reading_at) AS snapshot_hour,
       count(*) FILTER (stored_flag IS NULL) AS new_readings,
       (round((sum(reading_value) * 10000)::HUGEINT / count(*))::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_value,
       min(reading_value) AS min_value, max(reading_value) AS max_value, count(*) AS reading_count,
       count(*) FILTER (coalesce(stored_flag, is_anomaly)) AS alert_count
FROM ${three_sigma_verdicts} JOIN sensor USING (sensor_id)
GROUP BY ALL HAVING new_readings > 0
