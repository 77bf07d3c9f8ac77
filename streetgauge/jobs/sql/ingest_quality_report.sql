WITH messages AS (
    SELECT message_id, date_trunc('hour', enqueued_at) AS arrival_hour, outcome, count(*) AS deliveries,
           floor((epoch_us(enqueued_at) - epoch_us(device_at)) / 1000000)::BIGINT AS lag
    FROM ${parsed_deliveries} GROUP BY ALL
)
SELECT arrival_hour, sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
       count(*) FILTER (outcome = 'ok') AS ok_count, count(*) FILTER (outcome = 'dropped') AS dropped_count,
       count(*) FILTER (outcome = 'malformed') AS malformed_count, count(*) FILTER (lag > 900) AS late_count,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_seconds,
       max(lag) AS max_lag_seconds
FROM messages GROUP BY arrival_hour
