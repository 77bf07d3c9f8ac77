WITH signals AS (
    SELECT city_id, reading_at AS happened_at, 1 AS readings, points, 0 AS unresolved FROM ${penalised_readings}
    UNION ALL
    SELECT city_id, alert_raised_at, 0, 0, (NOT is_resolved)::INT FROM alert JOIN sensor USING (sensor_id)
), windowed AS (
    SELECT *, epoch(date_trunc('hour', happened_at))::BIGINT + 3600 * unnest(range(1, 25)) AS end_second FROM signals
)
SELECT city_id, to_timestamp(end_second) AS window_end, sum(readings)::BIGINT AS reading_count,
       sum(points)::BIGINT AS anomaly_penalty, sum(unresolved)::BIGINT AS open_alerts,
       greatest(100 - anomaly_penalty - 10 * open_alerts, 0)::INT AS health_score
FROM windowed GROUP BY city_id, end_second
