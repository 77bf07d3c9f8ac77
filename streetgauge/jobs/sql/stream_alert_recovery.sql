SELECT alert_id, a.sensor_id, reading_id AS recovery_reading_id, reading_at AS recovered_at,
       reading_value AS recovery_value
FROM alert a LEFT JOIN sensor_reading r
    ON a.sensor_id = r.sensor_id AND NOT is_anomaly
   AND epoch_us(reading_at) - epoch_us(alert_raised_at) BETWEEN 1 AND 7200000000
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY reading_at, reading_id) = 1
