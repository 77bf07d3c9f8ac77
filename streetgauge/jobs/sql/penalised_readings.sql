-- Readings of known sensors with the points that each costs its city.
SELECT city_id, upper(rtrim(type_code, ' ')) AS kind, reading_value, reading_at, is_anomaly,
       is_anomaly::INT * CASE kind WHEN 'AIR_QUALITY' THEN 5 WHEN 'TRAFFIC' THEN 3 WHEN 'NOISE' THEN 2 ELSE 0 END
           AS points
FROM sensor_reading JOIN sensor USING (sensor_id) LEFT JOIN sensor_type USING (sensor_type_id)
