WITH instants AS (
    SELECT DISTINCT sensor_id, reading_at FROM sensor_reading JOIN sensor USING (sensor_id)
    WHERE is_active AND reading_at <= '2024-01-31 00:00:00+00'
)
SELECT sensor_id, reading_at AS last_seen_at, reading_at + INTERVAL 15 MINUTES AS alert_raised_at,
       lead(reading_at) OVER (PARTITION BY sensor_id ORDER BY reading_at) AS back_at
FROM instants QUALIFY coalesce(back_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') > alert_raised_at
