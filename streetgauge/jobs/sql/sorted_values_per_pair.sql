-- Every value of each city and type in ascending order: what approx_value_percentiles estimates from.
SELECT city_id, sensor_type_id, list(reading_value ORDER BY reading_value) AS group_values
FROM sensor_reading JOIN sensor USING (sensor_id)
GROUP BY city_id, sensor_type_id ORDER BY city_id, sensor_type_id
