-- Alerts whose sensor, city and type exist, with their minutes to resolution and SLA class.
SELECT alert.*, sensor_code, city_id, city_name, type_name AS alert_type, severity,
       date_diff('minute', alert_raised_at, alert_resolved_at) AS taken,
       CASE WHEN NOT is_resolved THEN 'OPEN' WHEN taken <= 30 THEN 'SLA_MET'
            WHEN taken <= 120 THEN 'SLA_BREACHED_MINOR' ELSE 'SLA_BREACHED_MAJOR' END AS sla_status
FROM alert JOIN sensor USING (sensor_id) JOIN city USING (city_id) JOIN alert_type USING (alert_type_id)
