WITH marked AS (
    SELECT *, alert_raised_at > lag(alert_raised_at) OVER (PARTITION BY city_id ORDER BY alert_raised_at)
                                + INTERVAL 15 MINUTES AS opens_burst
    FROM alert JOIN sensor USING (sensor_id) JOIN alert_type USING (alert_type_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY city_id ORDER BY alert_raised_at) AS burst FROM marked
)
SELECT city_id, min(alert_raised_at) AS started_at, max(alert_raised_at) AS ended_at, count(*) AS alert_count,
       count(DISTINCT sensor_id) AS sensor_count, max(severity) AS max_severity
FROM numbered GROUP BY city_id, burst HAVING count(*) >= 3
