WITH limits AS (
    SELECT sensor_id, thresholds.warning AS warning, thresholds.critical AS critical
    FROM sensor s JOIN sensor_registry r ON upper(rtrim(s.sensor_code, ' ')) = upper(rtrim(r.sensor_code, ' '))
    QUALIFY registry_id = max(registry_id) OVER (PARTITION BY sensor_id)
)
SELECT reading_id, sensor_id, reading_at AS alert_raised_at, reading_value AS trigger_value,
       IF(reading_value::DOUBLE > critical, critical, warning) AS threshold_value,
       IF(reading_value::DOUBLE > critical, 'critical', 'warning') AS breach_level
FROM sensor_reading JOIN limits USING (sensor_id)
WHERE reading_value::DOUBLE > critical OR reading_value::DOUBLE > warning
