SELECT min(reading_id) AS reading_id, sensor_id, reading_at, reading_value,
       arg_min(is_anomaly, reading_id) AS is_anomaly, count(*) AS copy_count,
       count(*) OVER (PARTITION BY sensor_id, reading_at) > 1 AS has_conflict
FROM sensor_reading
GROUP BY sensor_id, reading_at, reading_value
