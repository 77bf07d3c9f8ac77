SELECT registry_id, sensor_code, sensor_type, description,
       city.code AS city_code, city.name AS city_name, city.country AS country_code,
       geo_location.coordinates[1] AS longitude, geo_location.coordinates[2] AS latitude,
       unit, thresholds.warning AS warning, thresholds.critical AS critical, installed_at
FROM sensor_registry WHERE is_active
