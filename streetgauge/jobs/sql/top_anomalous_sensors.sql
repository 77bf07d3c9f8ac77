WITH rates AS (
    SELECT city_name, sensor_code, sensor_type, count(*) AS total_readings,
           count(*) FILTER (is_anomaly) AS anomaly_count,
           (round(10000 * anomaly_count / total_readings)::INT * 0.01)::DECIMAL(5, 2) AS anomaly_rate_pct
    FROM ${scan_readings} WHERE reading_at >= '2024-01-24 00:00:00+00'
    GROUP BY sensor_id, city_name, sensor_code, sensor_type
)
SELECT *, dense_rank() OVER (PARTITION BY city_name ORDER BY anomaly_rate_pct DESC)::INT AS city_rank
FROM rates QUALIFY city_rank <= 3
