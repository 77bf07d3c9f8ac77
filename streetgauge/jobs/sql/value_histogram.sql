SELECT coalesce(IF(event_value < 500, list_max([low FOR low IN [0, 50, 100, 150, 200, 300] IF low <= event_value]),
                   NULL)::VARCHAR, '500+') AS bucket,
       count(*) AS event_count
FROM sensor_events WHERE event_at >= '2024-01-24 00:00:00+00'
GROUP BY bucket
