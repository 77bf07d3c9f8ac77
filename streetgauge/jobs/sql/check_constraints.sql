SELECT 'alert_type' AS table_name, 'range' AS rule_kind, 'severity' AS column_name, count(*) AS violations
FROM alert_type WHERE severity NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'country', 'primary_key', 'country_id', count(country_id) - count(DISTINCT country_id)
FROM country
UNION ALL
SELECT 'city', 'primary_key', 'city_id', count(city_id) - count(DISTINCT city_id)
FROM city
UNION ALL
SELECT 'sensor_type', 'primary_key', 'sensor_type_id', count(sensor_type_id) - count(DISTINCT sensor_type_id)
FROM sensor_type
UNION ALL
SELECT 'alert_type', 'primary_key', 'alert_type_id', count(alert_type_id) - count(DISTINCT alert_type_id)
FROM alert_type
UNION ALL
SELECT 'sensor', 'primary_key', 'sensor_id', count(sensor_id) - count(DISTINCT sensor_id)
FROM sensor
UNION ALL
SELECT 'sensor_reading', 'primary_key', 'reading_id', count(reading_id) - count(DISTINCT reading_id)
FROM sensor_reading
UNION ALL
SELECT 'alert', 'primary_key', 'alert_id', count(alert_id) - count(DISTINCT alert_id)
FROM alert
UNION ALL
SELECT 'country', 'unique', 'country_code', count(country_code) - count(DISTINCT upper(rtrim(country_code, ' ')))
FROM country
UNION ALL
SELECT 'sensor_type', 'unique', 'type_code', count(type_code) - count(DISTINCT upper(rtrim(type_code, ' ')))
FROM sensor_type
UNION ALL
SELECT 'sensor', 'unique', 'sensor_code', count(sensor_code) - count(DISTINCT upper(rtrim(sensor_code, ' ')))
FROM sensor
UNION ALL
SELECT 'city', 'unique', 'city_name', count(*) - count(DISTINCT (upper(rtrim(city_name, ' ')), country_id))
FROM city WHERE city_name IS NOT NULL AND country_id IS NOT NULL
UNION ALL
SELECT 'city', 'foreign_key', 'country_id', count(country_id)
FROM city ANTI JOIN country USING (country_id)
UNION ALL
SELECT 'sensor', 'foreign_key', 'city_id', count(city_id)
FROM sensor ANTI JOIN city USING (city_id)
UNION ALL
SELECT 'sensor', 'foreign_key', 'sensor_type_id', count(sensor_type_id)
FROM sensor ANTI JOIN sensor_type USING (sensor_type_id)
UNION ALL
SELECT 'sensor_reading', 'foreign_key', 'sensor_id', count(sensor_id)
FROM sensor_reading ANTI JOIN sensor USING (sensor_id)
UNION ALL
SELECT 'alert', 'foreign_key', 'sensor_id', count(sensor_id)
FROM alert ANTI JOIN sensor USING (sensor_id)
UNION ALL
SELECT 'alert', 'foreign_key', 'alert_type_id', count(alert_type_id)
FROM alert ANTI JOIN alert_type USING (alert_type_id)
UNION ALL
SELECT 'country', 'not_null', '*', (SELECT count(*) FROM country) - count(*)
FROM country WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'city', 'not_null', '*', (SELECT count(*) FROM city) - count(*)
FROM city WHERE COLUMNS(* EXCLUDE (population)) IS NOT NULL
UNION ALL
SELECT 'sensor_type', 'not_null', '*', (SELECT count(*) FROM sensor_type) - count(*)
FROM sensor_type WHERE COLUMNS(*) IS NOT NULL
UNION ALL
SELECT 'alert_type', 'not_null', '*', (SELECT count(*) FROM alert_type) - count(*)
FROM alert_type WHERE COLUMNS(* EXCLUDE (description)) IS NOT NULL
UNION ALL
SELECT 'sensor', 'not_null', '*', (SELECT count(*) FROM sensor) - count(*)
FROM sensor WHERE COLUMNS(* EXCLUDE (location_desc, latitude, longitude, installed_at)) IS NOT NULL
UNION ALL
SELECT 'sensor_reading', 'not_null', '*', (SELECT count(*) FROM sensor_reading) - count(*)
FROM sensor_reading WHERE COLUMNS(* EXCLUDE (raw_payload)) IS NOT NULL
UNION ALL
SELECT 'alert', 'not_null', '*', (SELECT count(*) FROM alert) - count(*)
FROM alert WHERE COLUMNS(* EXCLUDE (alert_resolved_at, notes)) IS NOT NULL
