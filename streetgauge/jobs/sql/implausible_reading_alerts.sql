WITH centred AS (
    SELECT *, quantile_disc(reading_value, 0.5) OVER (PARTITION BY sensor_id) AS median_value,
           abs(reading_value::DECIMAL(19, 4) - median_value) AS distance
    FROM sensor_reading
)
SELECT reading_id, sensor_id, reading_at, reading_value, median_value,
       quantile_disc(distance, 0.5) OVER (PARTITION BY sensor_id) AS median_deviation
FROM centred QUALIFY median_deviation > 0 AND distance > 20 * median_deviation
