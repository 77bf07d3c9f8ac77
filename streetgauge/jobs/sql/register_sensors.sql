-- Without sensor_id, which for an added sensor may be any unused number.
WITH documents AS (
    SELECT *, upper(rtrim(sensor_code, ' ')) AS code, city.name AS named_city, city.country AS named_country,
           abs(geo_location.coordinates[1]) <= 180 AND abs(geo_location.coordinates[2]) <= 90 AS is_located,
           IF(is_located, TRY_CAST(geo_location.coordinates[1]::VARCHAR AS DECIMAL(9, 6)), NULL) AS lon,
           IF(is_located, TRY_CAST(geo_location.coordinates[2]::VARCHAR AS DECIMAL(9, 6)), NULL) AS lat
    FROM sensor_registry
), matched AS (
    SELECT *, max(registry_id) OVER (PARTITION BY code) AS newest_id,
           (SELECT arg_min(s, sensor_id) FROM sensor s WHERE upper(rtrim(s.sensor_code, ' ')) = code) AS known,
           (SELECT min(sensor_type_id) FROM sensor_type t
            WHERE upper(rtrim(type_code, ' ')) = upper(rtrim(documents.sensor_type, ' '))) AS type_id,
           (SELECT min(city_id) FROM city JOIN country USING (country_id)
            WHERE upper(rtrim(city_name, ' ')) = upper(rtrim(named_city, ' '))
              AND upper(rtrim(country_code, ' ')) = upper(rtrim(named_country, ' '))) AS place_id
    FROM documents
), judged AS (
    SELECT *, CASE WHEN code IS NULL OR regexp_full_match(code, '[\s\p{Z}]*') OR length(sensor_code) > 50 THEN 'bad_code'
                   WHEN registry_id < newest_id THEN 'superseded'
                   WHEN known IS NULL THEN IF(type_id IS NULL OR place_id IS NULL, 'unresolved', 'added')
                   WHEN is_active <> known.is_active THEN 'updated'
                   WHEN is_located AND (lon, lat) IS DISTINCT FROM (known.longitude, known.latitude) THEN 'updated'
                   ELSE 'unchanged' END AS outcome
    FROM matched
)
SELECT registry_id, outcome, sensor_code, type_id AS sensor_type_id, place_id AS city_id,
       left(description, 255) AS location_desc, lat AS latitude, lon AS longitude,
       coalesce(is_active, true) AS is_active, installed_at, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at
FROM judged WHERE outcome = 'added'
UNION ALL
SELECT registry_id, outcome, known.sensor_code, known.sensor_type_id, known.city_id, known.location_desc,
       coalesce(lat, known.latitude), coalesce(lon, known.longitude), coalesce(is_active, known.is_active),
       known.installed_at, IF(outcome = 'updated', TIMESTAMPTZ '2024-02-01 00:00:00+00', known.updated_at)
FROM judged WHERE outcome IN ('updated', 'unchanged')
UNION ALL BY NAME
SELECT registry_id, outcome FROM judged WHERE outcome IN ('bad_code', 'superseded', 'unresolved')
