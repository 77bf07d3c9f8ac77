SELECT dayname(reading_date) AS day_of_week, (dayofweek(reading_date) + 1)::INT AS day_num,
       reading_hour AS hour_of_day, city_name,
       round((sum(reading_value) * 10000)::HUGEINT / (10000 * count(*)))::BIGINT AS avg_traffic,
       round(max(reading_value))::BIGINT AS peak_traffic, count(*) AS sample_count,
       CASE WHEN reading_hour IN (6, 7, 8, 9) THEN 'MORNING_PEAK'
            WHEN reading_hour IN (16, 17, 18, 19) THEN 'EVENING_PEAK'
            WHEN reading_hour NOT BETWEEN 6 AND 21 THEN 'OFF_PEAK' ELSE 'SHOULDER' END AS period_type
FROM ${scan_readings}
WHERE reading_at >= '2024-01-01 00:00:00+00' AND upper(rtrim(sensor_type, ' ')) = 'TRAFFIC'
GROUP BY ALL
