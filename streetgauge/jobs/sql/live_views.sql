WITH resolved_alerts AS MATERIALIZED (
    SELECT a.* REPLACE (coalesce(r.alert_resolved_at, a.alert_resolved_at) AS alert_resolved_at,
                        a.is_resolved OR r.alert_id IS NOT NULL AS is_resolved)
    FROM alert a LEFT JOIN ${resolve_alerts} r ON r.alert_id = a.alert_id AND outcome = 'resolved'
), added AS MATERIALIZED (
    SELECT *, (SELECT coalesce(max(reading_id), 0) FROM sensor_reading) + row_number() OVER () AS reading_id
    FROM ${ingest_readings}
), all_readings AS MATERIALIZED (
    FROM sensor_reading UNION ALL BY NAME SELECT * EXCLUDE (message_id, alert_raised) FROM added
), all_alerts AS MATERIALIZED (
    FROM resolved_alerts
    UNION ALL BY NAME
    SELECT -reading_id AS alert_id, sensor_id, ${anomaly_alert_type} AS alert_type_id, reading_at AS alert_raised_at,
           false AS is_resolved
    FROM added WHERE alert_raised
)
SELECT 'start' AS stage, * FROM ${refresh_views}
UNION ALL (WITH alert AS (FROM resolved_alerts) SELECT 'resolved', * FROM ${refresh_views})
UNION ALL (
    WITH alert AS (FROM all_alerts), sensor_reading AS (FROM all_readings) SELECT 'ingested', * FROM ${refresh_views}
)
