-- Ordered pairs of different sensors with valid coordinates that lie at most 10 km apart.
WITH located AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon
    FROM sensor WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.sensor_id, b.sensor_id AS other_id, a.sensor_type_id = b.sensor_type_id AS same_type,
       a.is_active AND b.is_active AS both_active,
       2 * 6378100 * asin(sqrt(least(
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2, 1))) AS metres
FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
WHERE a.sensor_id <> b.sensor_id AND metres <= 10000
