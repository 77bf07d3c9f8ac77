WITH RECURSIVE near AS (
    SELECT sensor_id, other_id FROM ${sensor_distances} WHERE metres <= 1000
    UNION SELECT sensor_id, sensor_id FROM alert
), links AS MATERIALIZED (
    SELECT a.alert_id, b.alert_id AS other_alert
    FROM alert a JOIN near USING (sensor_id) JOIN alert b ON b.sensor_id = other_id
    WHERE abs(epoch_us(a.alert_raised_at) - epoch_us(b.alert_raised_at)) <= 1800000000
), reached (alert_id, origin) AS (
    SELECT alert_id, alert_id FROM alert
    UNION
    SELECT other_alert, origin FROM reached JOIN links USING (alert_id) WHERE origin < other_alert
)
SELECT alert_id, incident_id, count(*) OVER incident AS alert_count,
       count(DISTINCT sensor_id) OVER incident AS sensor_count,
       min(alert_raised_at) OVER incident AS started_at, max(alert_raised_at) OVER incident AS ended_at
FROM (SELECT alert_id, min(origin) AS incident_id FROM reached GROUP BY alert_id) JOIN alert USING (alert_id)
WINDOW incident AS (PARTITION BY incident_id)
