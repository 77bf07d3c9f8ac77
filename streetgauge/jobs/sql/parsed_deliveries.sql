WITH documents AS (
    -- Numbers are quoted in a second copy, so that their digits do not pass through a double.
    SELECT *, IF(json_valid(body), body, NULL) AS doc,
           regexp_replace(doc, '("value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'gi') AS quoted,
           json_keys(doc) AS sent_names,
           [replace(lower(name), 'sensor_code', 'sensorcode') FOR name IN sent_names] AS names,
           [name FOR name IN names IF name IN ('sensorcode', 'value', 'timestamp')] AS used,
           '/' || sent_names[list_position(names, 'sensorcode')] AS code_path,
           '/' || sent_names[list_position(names, 'value')] AS value_path,
           '/' || sent_names[list_position(names, 'timestamp')] AS time_path
    FROM queue_messages
), members AS (
    SELECT *, json_extract_string(doc, code_path) AS code, json_extract_string(doc, time_path) AS time_text,
           IF(json_type(doc, value_path) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              TRY_CAST(json_extract_string(quoted, value_path) AS DECIMAL(18, 4)), NULL) AS number,
           IF(regexp_full_match(time_text,
                                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'),
              TRY_CAST(time_text AS TIMESTAMPTZ), NULL) AS instant
    FROM documents
), classified AS (
    SELECT *, CASE WHEN json_type(doc) = 'NULL' THEN 'dropped'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR list_unique(used) < len(used) THEN 'malformed'
                   WHEN code IS NULL OR regexp_full_match(code, '[\s\p{Z}]*') THEN 'dropped'
                   WHEN json_type(doc, code_path) = 'VARCHAR' AND number IS NOT NULL
                        AND (time_text IS NULL OR instant IS NOT NULL) THEN 'ok'
                   ELSE 'malformed' END AS outcome
    FROM members
)
SELECT message_id, enqueued_at, outcome, IF(outcome = 'ok', code, NULL) AS sensor_code,
       IF(outcome = 'ok', number, NULL) AS reading_value, IF(outcome = 'ok', instant, NULL) AS device_at, body
FROM classified
