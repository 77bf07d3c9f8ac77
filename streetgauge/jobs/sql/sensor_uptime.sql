WITH spans AS (
    SELECT sensor_id, epoch_us(reading_at) AS begins,
           least(begins + 900000000, lead(begins) OVER (PARTITION BY sensor_id ORDER BY begins)) AS ends,
           reading_at::DATE AS own_date
    FROM sensor_reading
), by_date AS (
    SELECT *, epoch_us(report_date::TIMESTAMP) AS midnight
    FROM (SELECT *, unnest([own_date, own_date + 1]) AS report_date FROM spans)
)
SELECT sensor_id, report_date, count(*) FILTER (own_date = report_date) AS reading_count,
       sum(greatest(least(ends, midnight + 86400000000) - greatest(begins, midnight), 0)) / 1000000 AS fresh_seconds,
       100 * fresh_seconds / 86400 AS uptime_pct
FROM (SELECT sensor_id, DATE '2024-01-01' + unnest(range(30))::INT AS report_date FROM sensor WHERE is_active)
LEFT JOIN by_date USING (sensor_id, report_date)
GROUP BY sensor_id, report_date
