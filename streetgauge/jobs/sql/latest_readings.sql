-- Each sensor's reading with the greatest time, then id.
SELECT * FROM sensor_reading
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY reading_at DESC, reading_id DESC) = 1
