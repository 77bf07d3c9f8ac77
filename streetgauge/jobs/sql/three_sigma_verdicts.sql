-- Scores the rows of a relation called "measured", which the including statement defines.
WITH sums AS (
    SELECT *, count(*) OVER last_day AS n, sum(units) OVER last_day AS total,
           sum(units * units) OVER last_day AS squares
    FROM (SELECT *, (reading_value::DECIMAL(30, 4) * 10000)::HUGEINT AS units FROM measured)
    WINDOW last_day AS (PARTITION BY sensor_id ORDER BY epoch_us(reading_at)
                        RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (units, n, total, squares), n AS baseline_count,
       (round(total / n)::BIGINT * 0.0001)::DECIMAL(18, 4) AS baseline_avg,
       (round(sqrt((n * squares - total * total) / nullif(n * (n - 1), 0)))::BIGINT * 0.0001)::DECIMAL(20, 4)
           AS baseline_std,
       coalesce(baseline_std > 0 AND abs(reading_value - baseline_avg) > 3 * baseline_std, false) AS is_anomaly,
       (baseline_avg + 3 * baseline_std)::DECIMAL(20, 4) AS upper_limit
FROM sums
