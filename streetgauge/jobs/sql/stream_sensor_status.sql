SELECT * EXCLUDE (latest_is_anomaly) FROM ${sensor_states}
