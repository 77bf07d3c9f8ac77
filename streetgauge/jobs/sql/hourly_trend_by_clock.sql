WITH measured AS (
    FROM sensor_reading WHERE reading_at >= '2024-01-01 00:00:00+00' AND reading_at < '2024-01-31 00:00:00+00'
), observed AS (
    SELECT *, epoch(hour_bucket)::BIGINT AS at_second, (hourly_avg * 1000000)::HUGEINT AS units FROM ${hourly_means}
), clock AS (
    SELECT city_id, sensor_type_id, unnest(generate_series(min(at_second), max(at_second), 3600)) AS at_second
    FROM observed GROUP BY city_id, sensor_type_id
), filled AS (
    SELECT city_id, sensor_type_id, to_timestamp(c.at_second) AS hour_bucket,
           IF(a.at_second = b.at_second, a.reading_count, 0) AS reading_count,
           IF(a.at_second = b.at_second, a.hourly_avg, NULL) AS hourly_avg,
           coalesce(round((a.units * (b.at_second - c.at_second) + b.units * (c.at_second - a.at_second))
                          / nullif(b.at_second - a.at_second, 0))::BIGINT * 0.000001,
                    a.hourly_avg)::DECIMAL(24, 6) AS filled_avg
    FROM clock c
    ASOF JOIN observed a USING (city_id, sensor_type_id, at_second)
    ASOF JOIN (SELECT city_id AS city, sensor_type_id AS kind, at_second, units FROM observed) b
        ON c.city_id = b.city AND c.sensor_type_id = b.kind AND c.at_second <= b.at_second
)
SELECT *, (round((sum(hourly_avg) OVER one_day * 1000000)::HUGEINT / count(hourly_avg) OVER one_day)::BIGINT
           * 0.000001)::DECIMAL(24, 6) AS rolling_24h_avg,
       (hourly_avg - lag(hourly_avg, 24) OVER series)::DECIMAL(24, 6) AS dod_delta
FROM filled
WINDOW series AS (PARTITION BY city_id, sensor_type_id ORDER BY hour_bucket), one_day AS (series ROWS 23 PRECEDING)
