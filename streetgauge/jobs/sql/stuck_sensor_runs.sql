WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_at, reading_id)
            - row_number() OVER (PARTITION BY sensor_id, reading_value ORDER BY reading_at, reading_id) AS run
    FROM sensor_reading
)
SELECT first(reading_id ORDER BY reading_at, reading_id) AS first_reading_id, sensor_id, reading_value AS stuck_value,
       min(reading_at) AS started_at, max(reading_at) AS ended_at, count(*) AS reading_count
FROM numbered GROUP BY sensor_id, reading_value, run HAVING count(DISTINCT reading_at) >= 6
