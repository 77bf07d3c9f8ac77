WITH last_day AS (
    SELECT alert_id, count(*) AS readings, count(*) FILTER (is_anomaly) AS anomalies,
           (round((sum(reading_value) * 10000)::HUGEINT / count(*))::BIGINT * 0.0001)::DECIMAL(18, 4) AS mean
    FROM alert JOIN sensor_reading USING (sensor_id)
    WHERE epoch_us(alert_raised_at) - epoch_us(reading_at) BETWEEN 0 AND 86400000000
    GROUP BY alert_id
), last_at_instant AS (
    FROM sensor_reading QUALIFY reading_id = max(reading_id) OVER (PARTITION BY sensor_id, reading_at)
)
SELECT alert_id, a.sensor_id, reading_id, reading_at, reading_value, reading_value = trigger_value AS matches_trigger,
       coalesce(readings, 0) AS readings_24h, coalesce(anomalies, 0) AS anomalies_24h, mean AS avg_value_24h
FROM alert a ASOF LEFT JOIN last_at_instant r ON a.sensor_id = r.sensor_id AND alert_raised_at >= reading_at
LEFT JOIN last_day USING (alert_id)
