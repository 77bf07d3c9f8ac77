WITH RECURSIVE links AS MATERIALIZED (
    FROM ${sensor_distances} WHERE both_active AND metres <= 1000
), reached (sensor_id, origin) AS (
    SELECT sensor_id, sensor_id FROM sensor WHERE is_active AND abs(latitude) <= 90 AND abs(longitude) <= 180
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (sensor_id) WHERE origin < other_id
)
SELECT sensor_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size,
       count(DISTINCT sensor_type_id) OVER (PARTITION BY zone_id) AS zone_type_count
FROM (SELECT sensor_id, min(origin) AS zone_id FROM reached GROUP BY sensor_id) JOIN sensor USING (sensor_id)
