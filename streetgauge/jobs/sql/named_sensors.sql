-- Sensors whose type and city exist, with their names.
SELECT sensor_id, sensor_code, is_active, sensor_type_id, type_code AS sensor_type, unit,
       city_id, city_name, country_id
FROM sensor JOIN sensor_type USING (sensor_type_id) JOIN city USING (city_id)
