SELECT view_name, label, count(*) AS row_count, coalesce(sum(measure), 0)::BIGINT AS total
FROM (
    SELECT 'sensor_status' AS view_name, sensor_status AS label, active_alerts AS measure FROM ${sensor_status}
    UNION ALL SELECT 'hourly_trend', sensor_type, reading_count FROM ${hourly_trend}
    UNION ALL SELECT 'city_health_scorecard', country_name, health_score FROM ${city_health_scorecard}
    UNION ALL SELECT 'alert_response', sla_status, resolution_minutes FROM ${alert_response}
)
GROUP BY ALL
