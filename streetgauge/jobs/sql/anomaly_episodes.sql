WITH numbered AS (
    SELECT *, sum((NOT is_anomaly)::INT) OVER series AS run, lead(reading_at) OVER series AS next_at
    FROM sensor_reading WINDOW series AS (PARTITION BY sensor_id ORDER BY reading_at, reading_id)
)
SELECT first(reading_id ORDER BY reading_at, reading_id) AS first_reading_id, sensor_id,
       min(reading_at) AS started_at, max(reading_at) AS ended_at, count(*) AS reading_count,
       min(reading_value) AS min_value, max(reading_value) AS max_value,
       last(next_at ORDER BY reading_at, reading_id) AS recovered_at
FROM numbered WHERE is_anomaly GROUP BY sensor_id, run
