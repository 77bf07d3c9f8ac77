-- The 24 hourly means of each sensor that daily_profile_clusters groups.
SELECT sensor_id, list(level ORDER BY hour) AS levels
FROM (SELECT sensor_id, hour(reading_at) AS hour, avg(reading_value) AS level
      FROM sensor_reading WHERE NOT is_anomaly GROUP BY ALL)
GROUP BY sensor_id HAVING count(*) = 24 AND min(level) < max(level) ORDER BY sensor_id
