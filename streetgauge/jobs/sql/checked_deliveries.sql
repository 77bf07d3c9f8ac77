-- Queue messages with their sensor, if it accepts them.
SELECT m.* REPLACE (IF(outcome = 'ok', IF(sensor_id IS NULL, 'rejected', 'accepted'), outcome) AS outcome), sensor_id
FROM ${parsed_deliveries} m LEFT JOIN ${active_codes} ON code = upper(rtrim(sensor_code, ' '))
