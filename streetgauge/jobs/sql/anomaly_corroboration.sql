WITH flagged AS (
    SELECT reading_id, sensor_id, epoch_us(reading_at) AS at_micro
    FROM sensor_reading JOIN sensor USING (sensor_id) WHERE is_anomaly AND abs(latitude) <= 90 AND abs(longitude) <= 180
), witnesses AS (
    SELECT DISTINCT a.reading_id, other_id, same_type
    FROM flagged a JOIN ${sensor_distances} USING (sensor_id) JOIN flagged b ON b.sensor_id = other_id
    WHERE metres <= 1000 AND abs(a.at_micro - b.at_micro) <= 1800000000
)
SELECT reading_id, sensor_id, count(other_id) AS witness_count, count(*) FILTER (same_type) AS same_type_count
FROM flagged LEFT JOIN witnesses USING (reading_id) GROUP BY reading_id, sensor_id
