WITH recent AS (FROM sensor_events WHERE event_at >= '2024-01-24 00:00:00+00')
SELECT 'by_city' AS facet, metadata.city AS facet_value, count(*) AS event_count, NULL::BIGINT AS anomaly_count,
       avg(event_value) AS avg_value
FROM recent GROUP BY metadata.city
UNION ALL
SELECT 'by_type', metadata.type, count(*), count(*) FILTER (is_anomaly), NULL FROM recent GROUP BY metadata.type
UNION ALL
SELECT 'value_histogram', bucket, event_count, NULL, NULL FROM ${value_histogram}
UNION ALL
SELECT 'summary', NULL, count(*), count(*) FILTER (is_anomaly), avg(event_value) FROM recent HAVING count(*) > 0
