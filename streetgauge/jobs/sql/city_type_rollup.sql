SELECT CASE grouping(r.city_name, r.sensor_type) WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'CITY_SUBTOTAL'
                                                  ELSE 'GRAND_TOTAL' END AS row_type,
       coalesce(r.city_name, 'ALL CITIES') AS city_name, coalesce(r.sensor_type, 'ALL TYPES') AS sensor_type,
       count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count,
       (round((sum(reading_value) * 10000)::HUGEINT / (100 * count(*)))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_reading,
       count(*) FILTER (is_anomaly) AS total_anomalies,
       (round(10000 * total_anomalies / reading_count)::INT * 0.01)::DECIMAL(5, 2) AS anomaly_rate_pct
FROM ${scan_readings} r WHERE reading_at >= '2024-01-24 00:00:00+00'
GROUP BY ROLLUP (r.city_name, r.sensor_type) HAVING count(*) > 0
