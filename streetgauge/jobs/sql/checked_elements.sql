-- Elements of gateway posts with their sensor, if it accepts them.
SELECT payload_id, sensor_id, reading_value, coalesce(device_at, received_at) AS reading_at,
       CASE WHEN sensor_code IS NULL OR reading_value IS NULL THEN 'skipped'
            WHEN sensor_id IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome
FROM ${parse_bulk_json} JOIN bulk_payloads USING (payload_id)
LEFT JOIN ${active_codes} ON code = upper(rtrim(sensor_code, ' '))
