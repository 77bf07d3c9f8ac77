SELECT metadata.city AS city_code, metadata.type AS sensor_type, entry.key AS channel, event_at::DATE AS event_date,
       count(entry.value) AS sample_count, count(*) - count(entry.value) AS null_count,
       avg(entry.value) AS avg_value, min(entry.value) AS min_value, max(entry.value) AS max_value
FROM (SELECT *, unnest(map_entries(raw)) AS entry FROM sensor_events)
GROUP BY ALL
