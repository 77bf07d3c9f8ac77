WITH dead AS (
    SELECT *, upper(rtrim(sensor_code, ' ')) AS code
    FROM ${checked_deliveries} WHERE outcome IN ('malformed', 'rejected')
)
SELECT CASE WHEN outcome = 'malformed' THEN 'malformed'
            WHEN code IN (SELECT upper(rtrim(sensor_code, ' ')) FROM sensor) THEN 'inactive'
            WHEN code IN (SELECT upper(rtrim(sensor_code, ' ')) FROM sensor_registry) THEN 'registry_only'
            ELSE 'unknown' END AS reason,
       code AS sensor_code, count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
       min(enqueued_at) AS first_at, max(enqueued_at) AS last_at
FROM dead GROUP BY outcome, code
