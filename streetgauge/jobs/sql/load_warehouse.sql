WITH countries AS (
    SELECT country_id AS id, CASE WHEN country_code IS NULL OR country_name IS NULL THEN 'invalid' END AS fault,
           coalesce(fault, IF(id > min(id) OVER (PARTITION BY fault, upper(rtrim(country_code, ' '))),
                              'duplicate', 'loaded')) AS outcome
    FROM country
), cities AS (
    SELECT id, coalesce(fault, IF(id > min(id) OVER (PARTITION BY fault, upper(rtrim(city_name, ' ')), country_id),
                                  'duplicate', 'loaded')) AS outcome
    FROM (SELECT *, city_id AS id,
                 CASE WHEN city_name || country_id || latitude || longitude || created_at IS NULL THEN 'invalid'
                      WHEN country_id NOT IN (SELECT id FROM countries WHERE outcome = 'loaded') THEN 'orphan' END AS fault
          FROM city)
), types AS (
    SELECT sensor_type_id AS id, CASE WHEN type_code || type_description || unit IS NULL THEN 'invalid' END AS fault,
           coalesce(fault, IF(id > min(id) OVER (PARTITION BY fault, upper(rtrim(type_code, ' '))),
                              'duplicate', 'loaded')) AS outcome
    FROM sensor_type
), alert_types AS (
    SELECT alert_type_id AS id, IF(type_name IS NOT NULL AND severity BETWEEN 1 AND 5, 'loaded', 'invalid') AS outcome
    FROM alert_type
), sensors AS (
    SELECT id, coalesce(fault, IF(id > min(id) OVER (PARTITION BY fault, upper(rtrim(sensor_code, ' '))),
                                  'duplicate', 'loaded')) AS outcome
    FROM (SELECT *, sensor_id AS id,
                 CASE WHEN sensor_code || sensor_type_id || city_id || is_active || created_at || updated_at IS NULL
                          THEN 'invalid'
                      WHEN city_id NOT IN (SELECT id FROM cities WHERE outcome = 'loaded')
                          OR sensor_type_id NOT IN (SELECT id FROM types WHERE outcome = 'loaded') THEN 'orphan' END AS fault
          FROM sensor)
), readings AS (
    SELECT reading_id AS id,
           CASE WHEN sensor_id || reading_value || reading_at || is_anomaly IS NULL THEN 'invalid'
                WHEN sensor_id NOT IN (SELECT id FROM sensors WHERE outcome = 'loaded') THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM sensor_reading
), alerts AS (
    SELECT alert_id AS id,
           CASE WHEN sensor_id || alert_type_id || trigger_value || threshold_value || alert_raised_at || is_resolved IS NULL
                    THEN 'invalid'
                WHEN sensor_id NOT IN (SELECT id FROM sensors WHERE outcome = 'loaded')
                    OR alert_type_id NOT IN (SELECT id FROM alert_types WHERE outcome = 'loaded') THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM alert
)
SELECT table_name, outcome, count(*) AS row_count, sum(id)::DECIMAL(38, 0) AS id_sum
FROM (
    SELECT 'country' AS table_name, id, outcome FROM countries
    UNION ALL SELECT 'city', id, outcome FROM cities
    UNION ALL SELECT 'sensor_type', id, outcome FROM types
    UNION ALL SELECT 'alert_type', id, outcome FROM alert_types
    UNION ALL SELECT 'sensor', id, outcome FROM sensors
    UNION ALL SELECT 'sensor_reading', id, outcome FROM readings
    UNION ALL SELECT 'alert', id, outcome FROM alerts
)
GROUP BY ALL
