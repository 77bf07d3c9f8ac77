WITH losses AS (
    SELECT city_id, reading_at::DATE AS score_date, points, 0 AS unresolved FROM ${penalised_readings}
    UNION ALL
    SELECT city_id, alert_raised_at::DATE, 0, 1 FROM alert JOIN sensor USING (sensor_id)
    WHERE NOT is_resolved OR alert_resolved_at >= alert_raised_at::DATE + 1
), scores AS (
    SELECT city_id, score_date, coalesce(sum(points), 0)::BIGINT AS anomaly_penalty,
           coalesce(sum(unresolved), 0)::BIGINT AS open_alerts,
           greatest(100 - anomaly_penalty - 10 * open_alerts, 0)::INT AS health_score
    FROM (SELECT city_id, DATE '2024-01-01' + unnest(range(30))::INT AS score_date FROM city)
    LEFT JOIN losses USING (city_id, score_date)
    GROUP BY city_id, score_date
)
SELECT *, dense_rank() OVER (PARTITION BY score_date ORDER BY health_score DESC)::INT AS health_rank,
       health_score - lag(health_score) OVER (PARTITION BY city_id ORDER BY score_date) AS score_change
FROM scores
