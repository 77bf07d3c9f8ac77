WITH in_table AS (
    SELECT upper(rtrim(sensor_code, ' ')) AS code, sensor_id, type_code, city_name, is_active
    FROM sensor LEFT JOIN sensor_type USING (sensor_type_id) LEFT JOIN city USING (city_id)
    QUALIFY sensor_id = min(sensor_id) OVER (PARTITION BY code)
), in_registry AS (
    SELECT *, upper(rtrim(sensor_code, ' ')) AS code, count(*) OVER (PARTITION BY code) AS documents
    FROM sensor_registry WHERE sensor_code IS NOT NULL
    QUALIFY registry_id = max(registry_id) OVER (PARTITION BY code)
)
SELECT code AS sensor_code, sensor_id, registry_id, coalesce(documents, 0) AS document_count,
       IF(t.code = r.code, type_code IS DISTINCT FROM sensor_type, NULL) AS type_differs,
       IF(t.code = r.code, city_name IS DISTINCT FROM city.name, NULL) AS city_differs,
       IF(t.code = r.code, t.is_active IS DISTINCT FROM r.is_active, NULL) AS active_differs,
       CASE WHEN registry_id IS NULL THEN 'table_only' WHEN sensor_id IS NULL THEN 'registry_only'
            WHEN type_differs OR city_differs OR active_differs THEN 'mismatch' ELSE 'match' END AS status
FROM in_table t FULL JOIN in_registry r USING (code)
