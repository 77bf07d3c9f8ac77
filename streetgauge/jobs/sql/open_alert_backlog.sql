SELECT city_id, checked_at, count(*) AS open_alerts,
       count(*) FILTER (checked_at > alert_raised_at + INTERVAL 120 MINUTES) AS overdue_alerts,
       min(alert_raised_at) AS oldest_raised_at
FROM alert JOIN sensor USING (sensor_id)
JOIN generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00', INTERVAL 1 HOUR)
    AS clock (checked_at) ON alert_raised_at <= checked_at AND (NOT is_resolved OR alert_resolved_at > checked_at)
GROUP BY city_id, checked_at
