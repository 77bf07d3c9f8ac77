SELECT sensor_id, sensor_code, is_active,
       IF(sensor_id IN (SELECT sensor_id FROM ${checked_deliveries} WHERE outcome = 'accepted'),
          TIMESTAMPTZ '2024-02-01 00:00:00+00', updated_at) AS updated_at
FROM sensor
