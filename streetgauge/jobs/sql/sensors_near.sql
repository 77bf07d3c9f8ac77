SELECT registry_id, sensor_code, sensor_type, description, city_name,
       2 * 6378.1 * asin(sqrt(least(
           sin(radians(latitude + 26.2041) / 2) ^ 2
           + abs(cos(radians(latitude))) * cos(radians(-26.2041)) * sin(radians(longitude - 28.0473) / 2) ^ 2, 1)))
           AS distance_km
FROM ${active_sensors}
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND distance_km <= 10
