SELECT alert_id, sensor_code, city_name, alert_type, severity, trigger_value, threshold_value, alert_raised_at,
       alert_resolved_at, is_resolved, IF(is_resolved, taken, NULL) AS resolution_minutes, sla_status,
       row_number() OVER (PARTITION BY sensor_id ORDER BY alert_raised_at, alert_id) AS cumulative_alert_count,
       avg(taken) OVER (PARTITION BY alert_type_id) AS avg_resolution_minutes_by_type
FROM ${timed_alerts}
