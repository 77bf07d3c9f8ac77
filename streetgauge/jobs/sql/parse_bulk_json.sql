WITH arrays AS (
    -- Numbers are quoted first, so that their digits do not pass through a double.
    SELECT payload_id,
           json_extract(regexp_replace(IF(json_valid(body), body, NULL),
                                       '("value"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'), '$[*]') AS elements
    FROM bulk_payloads
), items AS (
    SELECT payload_id, (generate_subscripts(elements, 1) - 1)::INT AS element_index, unnest(elements) AS item
    FROM arrays
)
SELECT payload_id, element_index,
       IF(json_type(item, '/sensor_code') = 'VARCHAR', item ->> '/sensor_code', NULL) AS sensor_code,
       TRY_CAST(item ->> '/value' AS DECIMAL(18, 4)) AS reading_value,
       IF(regexp_full_match(item ->> '/timestamp',
                            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'),
          TRY_CAST(item ->> '/timestamp' AS TIMESTAMPTZ), NULL) AS device_at
FROM items
