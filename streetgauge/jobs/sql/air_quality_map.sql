WITH located AS (
    SELECT sensor_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM sensor JOIN sensor_type USING (sensor_type_id)
    WHERE upper(rtrim(type_code, ' ')) = 'AIR_QUALITY' AND abs(latitude) <= 90 AND abs(longitude) <= 180
), in_reach AS (
    -- Every cell of the rows near the sensor's latitude is tried.
    SELECT sensor_id, grid_row::INT AS grid_row, grid_col::INT AS grid_col,
           2 * 6378100 * asin(sqrt(least(
               sin(radians((grid_row + 0.5) / 100 - lat) / 2) ^ 2 + cos(radians(lat))
               * cos(radians((grid_row + 0.5) / 100)) * sin(radians((grid_col + 0.5) / 100 - lon) / 2) ^ 2, 1))) AS metres
    FROM (SELECT *, unnest(range((lat * 100)::INT - 4, (lat * 100)::INT + 4)) AS grid_row FROM located),
         range(-18000, 18000) columns(grid_col)
    WHERE grid_row BETWEEN -9000 AND 8999 AND metres <= 2000
), daily AS (
    SELECT sensor_id, reading_at::DATE AS map_date, avg(reading_value) AS mean
    FROM sensor_reading WHERE NOT is_anomaly GROUP BY ALL
)
SELECT map_date, grid_row, grid_col, count(*) AS sensor_count,
       sum(mean / greatest(metres, 10) ^ 2) / sum(1 / greatest(metres, 10) ^ 2) AS estimated_value
FROM in_reach JOIN daily USING (sensor_id)
GROUP BY ALL
