WITH kinds AS (
    SELECT city_id, kind, sum(points) AS points,
           {'mean': (round((sum(reading_value) * 1000000)::HUGEINT / count(*))::BIGINT * 0.000001)::DECIMAL(24, 6),
            'anomalies': count(*) FILTER (is_anomaly)} AS figures
    FROM ${penalised_readings} WHERE reading_at >= '2024-01-30 00:00:00+00' AND kind IS NOT NULL
    GROUP BY city_id, kind
), measured AS (
    SELECT city_id, sum(points) AS points, map_from_entries(list((kind, figures))) AS by_kind
    FROM kinds GROUP BY city_id
), alerted AS (
    SELECT city_id, count(*) AS raised, count(*) FILTER (NOT is_resolved) AS unresolved
    FROM alert JOIN sensor USING (sensor_id) WHERE alert_raised_at >= '2024-01-30 00:00:00+00' GROUP BY city_id
)
SELECT city_id, city_name, country_name,
       by_kind['AIR_QUALITY'].mean AS air_quality_avg, by_kind['AIR_QUALITY'].anomalies AS air_quality_anomalies,
       by_kind['TRAFFIC'].mean AS traffic_avg, by_kind['TRAFFIC'].anomalies AS traffic_anomalies,
       by_kind['NOISE'].mean AS noise_avg, by_kind['NOISE'].anomalies AS noise_anomalies,
       coalesce(raised, 0) AS total_alerts_24h, coalesce(unresolved, 0) AS open_alerts,
       greatest(100 - coalesce(points, 0) - 10 * open_alerts, 0)::INT AS health_score,
       dense_rank() OVER (ORDER BY health_score DESC)::INT AS health_rank
FROM city JOIN country USING (country_id) LEFT JOIN measured USING (city_id) LEFT JOIN alerted USING (city_id)
