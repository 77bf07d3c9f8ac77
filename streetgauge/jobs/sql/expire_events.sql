SELECT event_at::DATE AS event_date, count(*) FILTER (expired) AS expired_count,
       count(*) FILTER (NOT expired) AS kept_count, min(event_at) FILTER (NOT expired) AS oldest_kept_at
FROM (SELECT event_at, event_at < '2024-01-01 06:00:00+00' AS expired FROM sensor_events)
GROUP BY ALL
