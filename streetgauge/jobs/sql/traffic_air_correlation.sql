WITH means AS (
    SELECT city_id, kind, date_trunc('hour', reading_at) AS hour_bucket,
           (round((sum(reading_value) * 1000000)::HUGEINT / count(*))::BIGINT * 0.000001)::DECIMAL(24, 6) AS mean
    FROM ${penalised_readings} WHERE NOT is_anomaly GROUP BY ALL
)
SELECT t.city_id, lag_hours, count(*) AS pair_count,
       IF(count(*) > 2 AND min(t.mean) < max(t.mean) AND min(a.mean) < max(a.mean), corr(t.mean, a.mean), NULL)
           AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_hours FROM means WHERE kind = 'TRAFFIC') t
JOIN means a ON a.kind = 'AIR_QUALITY' AND a.city_id = t.city_id AND a.hour_bucket = t.hour_bucket + to_hours(lag_hours)
GROUP BY t.city_id, lag_hours
