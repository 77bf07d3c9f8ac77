WITH labels AS (
    SELECT city_id, sensor_status AS label FROM ${sensor_status} WHERE is_active
    UNION ALL
    SELECT city_id, sla_status FROM ${timed_alerts}
)
SELECT city_id, city_name, health_score, health_rank,
       count(*) FILTER (label = 'HEALTHY') AS healthy_sensors, count(*) FILTER (label = 'ALERT') AS alert_sensors,
       count(*) FILTER (label = 'ANOMALY') AS anomaly_sensors, count(*) FILTER (label = 'STALE') AS stale_sensors,
       count(*) FILTER (label = 'OFFLINE') AS offline_sensors, count(*) FILTER (label = 'OPEN') AS alerts_open,
       count(*) FILTER (label = 'SLA_MET') AS alerts_sla_met,
       count(*) FILTER (label LIKE 'SLA_BREACHED%') AS alerts_sla_breached
FROM ${city_health_scorecard} LEFT JOIN labels USING (city_id)
GROUP BY ALL
