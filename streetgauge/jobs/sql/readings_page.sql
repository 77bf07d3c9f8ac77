SELECT * EXCLUDE (sensor_id, city_id, reading_date, reading_hour), count(*) OVER () AS total_count
FROM ${scan_readings}
WHERE upper(rtrim(sensor_type, ' ')) = 'AIR_QUALITY'
  AND reading_at BETWEEN '2024-01-15 00:00:00+00' AND '2024-01-30 12:00:00+00'
ORDER BY reading_at DESC, reading_id DESC LIMIT 50 OFFSET 50
