WITH measured AS (FROM sensor_reading)
SELECT city_id, city_name, sensor_type_id, type_code AS sensor_type, unit, hours.* EXCLUDE (city_id, sensor_type_id),
       (round((sum(hourly_avg) OVER one_day * 1000000)::HUGEINT / count(hourly_avg) OVER one_day)::BIGINT
           * 0.000001)::DECIMAL(24, 6) AS rolling_24h_avg,
       (round((sum(hourly_avg) OVER one_week * 1000000)::HUGEINT / count(hourly_avg) OVER one_week)::BIGINT
           * 0.000001)::DECIMAL(24, 6) AS rolling_7d_avg,
       (hourly_avg - lag(hourly_avg) OVER series)::DECIMAL(24, 6) AS hoh_delta,
       (hourly_avg - lag(hourly_avg, 24) OVER series)::DECIMAL(24, 6) AS dod_delta,
       percent_rank() OVER (PARTITION BY city_id, sensor_type_id, hour_bucket::DATE ORDER BY hourly_avg)
           AS daily_percentile_rank
FROM ${hourly_means} AS hours JOIN sensor_type USING (sensor_type_id) JOIN city USING (city_id)
WINDOW series AS (PARTITION BY city_id, sensor_type_id ORDER BY hour_bucket),
       one_day AS (series ROWS 23 PRECEDING), one_week AS (series ROWS 167 PRECEDING)
