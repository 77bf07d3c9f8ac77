WITH cold AS (
    SELECT event_id, event_at, event_value,
           (SELECT min(sensor_id) FROM sensor
            WHERE upper(rtrim(sensor.sensor_code, ' ')) = upper(rtrim(metadata.sensor_code, ' '))) AS sensor_id,
           TRY_CAST(event_value AS DECIMAL(18, 4)) IS NOT NULL AS fits
    FROM sensor_events WHERE event_at < '2024-01-01 06:00:00+00'
)
SELECT event_id, event_at, event_value, sensor_id,
       CASE WHEN sensor_id IS NULL OR NOT fits THEN 'unusable'
            WHEN EXISTS (FROM sensor_reading r WHERE r.sensor_id = cold.sensor_id AND reading_at = event_at)
                THEN 'present'
            WHEN row_number() OVER (PARTITION BY sensor_id, event_at, fits ORDER BY event_id, event_value) = 1
                THEN 'moved'
            ELSE 'repeat' END AS outcome
FROM cold
