WITH slotted AS (
    SELECT *, hour(reading_at) AS hour_of_day, isodow(reading_at) > 5 AS is_weekend,
           (reading_value::DECIMAL(30, 4) * 10000)::HUGEINT AS units,
           reading_at >= '2024-01-24 00:00:00+00' AS is_scored
    FROM sensor_reading
), learned AS (
    SELECT sensor_id, hour_of_day, is_weekend, count(*) AS n,
           (round(sum(units) / n)::BIGINT * 0.0001)::DECIMAL(18, 4) AS expected_value,
           (round(sqrt((n * sum(units * units) - sum(units) * sum(units)) / nullif(n * (n - 1), 0)))::BIGINT
               * 0.0001)::DECIMAL(20, 4) AS expected_std
    FROM slotted WHERE NOT is_scored AND NOT is_anomaly GROUP BY sensor_id, hour_of_day, is_weekend
)
SELECT reading_id, sensor_id, coalesce(n, 0) AS train_count, expected_value, expected_std,
       coalesce(expected_std > 0 AND abs(reading_value - expected_value) > 3 * expected_std, false) AS is_unusual
FROM slotted LEFT JOIN learned USING (sensor_id, hour_of_day, is_weekend) WHERE is_scored
