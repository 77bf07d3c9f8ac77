SELECT city_name, alert_type, severity, count(*) AS total_alerts, count(*) FILTER (is_resolved) AS resolved_alerts,
       total_alerts - resolved_alerts AS open_alerts, count(*) FILTER (spent <= 30) AS resolved_under_30_min,
       count(*) FILTER (spent > 30 AND spent <= 120) AS resolved_31_to_120_min,
       count(*) FILTER (spent > 120) AS resolved_over_120_min,
       (round(10 * sum(spent) / count(spent))::BIGINT * 0.1)::DECIMAL(18, 1) AS avg_resolution_minutes,
       (round(1000 * resolved_under_30_min / nullif(IF(severity >= 3, resolved_alerts, 0), 0))::BIGINT
           * 0.1)::DECIMAL(4, 1) AS sla_compliance_pct,
       string_agg(DISTINCT sensor_code, ', ' ORDER BY sensor_code) AS involved_sensors
FROM (SELECT *, IF(is_resolved, taken, NULL) AS spent FROM ${timed_alerts})
WHERE alert_raised_at >= '2024-01-01 00:00:00+00'
GROUP BY city_name, alert_type, severity
