-- The exact counts that approx_heavy_senders estimates.
SELECT event_at::DATE AS day, metadata.sensor_code AS code, count(*) AS sent,
       sum(count(*)) OVER (PARTITION BY day)::BIGINT AS total
FROM sensor_events WHERE code IS NOT NULL GROUP BY day, code
