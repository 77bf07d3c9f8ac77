WITH tagged AS (
    SELECT DISTINCT sensor_code, lower(trim(unnest(tags), ' ')) AS tag
    FROM sensor_registry WHERE sensor_code IS NOT NULL
)
SELECT tag, count(DISTINCT sensor_code) AS sensor_count, count(event_id) AS event_count,
       count(*) FILTER (is_anomaly) AS anomaly_count,
       (round(10000 * anomaly_count / nullif(event_count, 0))::INT * 0.01)::DECIMAL(5, 2) AS anomaly_rate_pct
FROM tagged LEFT JOIN sensor_events ON sensor_code = metadata.sensor_code AND event_at >= '2024-01-24 00:00:00+00'
WHERE tag <> '' GROUP BY tag
