WITH placed AS (FROM ${named_sensors} JOIN country USING (country_id)), nodes AS (
    SELECT [country_name] AS names FROM country
    UNION ALL SELECT [country_name, city_name] FROM city JOIN country USING (country_id)
    UNION ALL SELECT DISTINCT [country_name, city_name, sensor_type] FROM placed
    UNION ALL SELECT [country_name, city_name, sensor_type, sensor_code] FROM placed WHERE is_active
)
SELECT repeat('  ', len(names) - 1) || names[-1] AS tree_node, (len(names) - 1)::INT AS depth,
       left(array_to_string(names, ' > '), 500) AS path
FROM nodes
