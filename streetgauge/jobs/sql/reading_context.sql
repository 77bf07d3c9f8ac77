WITH framed AS (
    SELECT reading_id, sensor_code, city_name, sensor_type, reading_at, reading_value, is_anomaly,
           lag(reading_value) OVER series AS prev_reading, lag(reading_value, 2) OVER series AS prev2_reading,
           lead(reading_value) OVER series AS next_reading,
           (round((sum(reading_value) OVER few * 1000000)::HUGEINT / count(reading_value) OVER few)::BIGINT
               * 0.000001)::DECIMAL(24, 6) AS rolling3_avg,
           (round((sum(reading_value) OVER series * 1000000)::HUGEINT / count(reading_value) OVER series)::BIGINT
               * 0.000001)::DECIMAL(24, 6) AS cumulative_avg,
           stddev_samp(reading_value) OVER many
               * (min(reading_value) OVER many < max(reading_value) OVER many)::INT AS rolling48_stddev
    FROM ${scan_readings} WHERE reading_at >= '2024-01-30 00:00:00+00'
    WINDOW series AS (PARTITION BY sensor_id ORDER BY reading_at, reading_id),
           few AS (series ROWS 2 PRECEDING), many AS (series ROWS 47 PRECEDING)
)
SELECT *, (reading_value - cumulative_avg)::DECIMAL(24, 6) AS deviation_from_baseline,
       ['FALLING', 'STABLE', 'RISING'][2 + coalesce(sign(reading_value - prev_reading), 0)] AS trend_direction,
       IF(rolling48_stddev > 0, round(((reading_value - rolling3_avg) / rolling48_stddev)::DECIMAL(18, 12), 3),
          0)::DOUBLE AS z_score
FROM framed
