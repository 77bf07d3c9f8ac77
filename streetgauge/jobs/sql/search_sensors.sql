WITH tokens AS (
    SELECT registry_id, unnest(regexp_extract_all(lower(concat(description, ' ', city.name)), '[\p{L}\p{N}]+')) AS token
    FROM sensor_registry
), counted AS (
    SELECT registry_id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df,
           sum(count(*)) OVER (PARTITION BY registry_id) AS words, sum(count(*)) OVER () AS all_words,
           (SELECT count(*) FROM sensor_registry) AS n
    FROM tokens GROUP BY registry_id, token
)
SELECT registry_id, sensor_code, description,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * words / (all_words / n))))
           AS score
FROM counted JOIN sensor_registry USING (registry_id)
WHERE token IN ('highway', 'traffic', 'n1')
GROUP BY ALL
