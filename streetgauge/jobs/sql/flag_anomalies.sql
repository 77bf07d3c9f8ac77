WITH measured AS (SELECT reading_id, sensor_id, reading_value, reading_at FROM sensor_reading)
SELECT reading_id, sensor_id, baseline_count, baseline_avg, baseline_std, is_anomaly
FROM ${three_sigma_verdicts}
