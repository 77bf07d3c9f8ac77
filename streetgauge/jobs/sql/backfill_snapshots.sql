SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS computed_at
FROM ${hourly_snapshot} SEMI JOIN (FROM sensor WHERE is_active) USING (city_id, sensor_type_id)
WHERE snapshot_hour BETWEEN '2024-01-30 01:00:00+00' AND '2024-01-31 00:00:00+00'
