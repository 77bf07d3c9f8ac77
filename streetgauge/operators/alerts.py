"""Alert lifecycle: triage, resolution and SLA reporting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from streetgauge.functions.clock import (
    HOUR,
    floor_div,
    timestamp_lit,
    micros,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from streetgauge.functions.decimals import mean, percent
from streetgauge.functions.health import (
    MINOR_BREACH_MINUTES,
    SLA_MINUTES,
    SLA_SEVERITY,
    minutes_to_resolve,
    sla_status,
)
from streetgauge.plans.lists import concat_ordered
from streetgauge.plans.running import with_running_totals, with_preceding_totals
from streetgauge.plans.staging import checkpoint, materialize
from streetgauge.sources.schemas import ALERT, ALERT_TYPE, REJECTED_REQUEST, SENSOR
from streetgauge.sources.table import Batch
from streetgauge.sources.warehouse import Warehouse

MAX_NOTES_LENGTH = 1000
RECOVERY_WINDOW = timedelta(hours=2)


def resolve_alerts(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Resolve each open alert using its earliest request, and return the outcome of every request.

    Non-null request notes overwrite the alert's notes. All other requests are rejected and stored with a
    rejection reason. Only the date partitions containing newly resolved alerts are rewritten.
    """
    alert_table = warehouse.table(ALERT)
    first_requests = requests.groupBy("alert_id").agg(
        F.min(struct("requested_at", "request_id", "notes")).alias("first")
    )
    matched_alerts = materialize(alert_table.read().join(first_requests, "alert_id"))
    resolved_alerts = matched_alerts.filter("NOT is_resolved").withColumns(
        {
            "is_resolved": lit(True),
            "alert_resolved_at": col("first.requested_at"),
            "notes": coalesce(substring("first.notes", 1, MAX_NOTES_LENGTH), "notes"),
        }
    )

    reason = when(col("is_resolved").isNull(), "unknown_alert").when(
        col("is_resolved") | (col("request_id") != col("first_request_id")),
        "already_resolved",
    )
    alert_states = matched_alerts.select(
        "alert_id", "is_resolved", col("first.request_id").alias("first_request_id")
    )
    rejected = (
        requests.join(alert_states, "alert_id", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    # Write rejections before the upsert: once the alerts are resolved, a retry would reject every request.
    batch = Batch.of(
        "resolve", requests.select("request_id", "alert_id", "requested_at")
    )
    warehouse.table(REJECTED_REQUEST).append(rejected, batch)
    alert_table.upsert(resolved_alerts)

    resolutions = (
        resolved_alerts.join(warehouse.read(SENSOR), "sensor_id", "left")
        .join(warehouse.read(ALERT_TYPE), "alert_type_id", "left")
        .select(
            "first.request_id",
            "alert_resolved_at",
            "notes",
            "sensor_code",
            col("type_name").alias("alert_type"),
        )
    )
    outcome = when(col("alert_resolved_at").isNull(), "rejected").otherwise("resolved")
    return (
        requests.select("request_id", "alert_id")
        .join(resolutions, "request_id", "left")
        .select(
            "request_id", "alert_id", outcome.alias("outcome"), *resolutions.columns[1:]
        )
    )


def alert_response(
    alerts: DataFrame, sensors: DataFrame, cities: DataFrame, alert_types: DataFrame
) -> DataFrame:
    """Enrich alerts with resolution time, SLA status, running count per sensor and mean resolution time per type."""
    enriched_alerts = materialize(
        alerts.drop("notes")
        .join(_select_alert_types(alert_types), "alert_type_id")
        .join(_get_sensor_cities(sensors, cities), "sensor_id")
    )
    mean_minutes = avg(minutes_to_resolve()).alias("avg_resolution_minutes_by_type")
    type_averages = materialize(
        enriched_alerts.groupBy("alert_type_id").agg(mean_minutes)
    )
    numbered_alerts = with_running_totals(
        enriched_alerts,
        ["sensor_id"],
        ["alert_raised_at", "alert_id"],
        {"cumulative_alert_count": lit(1)},
    )
    return numbered_alerts.join(type_averages, "alert_type_id").select(
        "alert_id",
        "sensor_code",
        "city_id",
        "city_name",
        "alert_type",
        "severity",
        "trigger_value",
        "threshold_value",
        "alert_raised_at",
        "alert_resolved_at",
        "is_resolved",
        when(col("is_resolved"), minutes_to_resolve()).alias("resolution_minutes"),
        sla_status().alias("sla_status"),
        "cumulative_alert_count",
        "avg_resolution_minutes_by_type",
    )


def sla_compliance(
    alerts: DataFrame, sensors: DataFrame, cities: DataFrame, alert_types: DataFrame
) -> DataFrame:
    """Compute resolution time buckets and SLA compliance per city name, alert type name and severity."""
    minutes = when(col("is_resolved"), minutes_to_resolve())
    count_aggs = {
        "total_alerts": count("*"),
        "resolved_alerts": count_if("is_resolved"),
        "open_alerts": count_if(~col("is_resolved")),
        "resolved_under_30_min": count_if(minutes <= SLA_MINUTES),
        "resolved_31_to_120_min": count_if(
            minutes.between(SLA_MINUTES + 1, MINOR_BREACH_MINUTES)
        ),
        "resolved_over_120_min": count_if(minutes > MINOR_BREACH_MINUTES),
    }
    total_aggs = {
        **count_aggs,
        "minutes_sum": F.sum(minutes),
        "timed_alerts": count(minutes),
    }
    group_keys = ["city_name", "alert_type", "severity"]
    compliance = percent(col("resolved_under_30_min"), col("resolved_alerts"), 1)
    per_sensor = materialize(
        alerts.groupBy("sensor_id", "alert_type_id")
        .agg(*[agg.alias(name) for name, agg in total_aggs.items()])
        .join(_select_alert_types(alert_types), "alert_type_id")
        .join(_get_sensor_cities(sensors, cities), "sensor_id")
        .groupBy(*group_keys, "sensor_code")
        .agg(*[F.sum(name).alias(name) for name in total_aggs])
    )
    sensor_codes = concat_ordered(
        per_sensor,
        group_keys,
        "sensor_code",
        col("sensor_code"),
        ", ",
        "involved_sensors",
    )
    return (
        per_sensor.groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in total_aggs])
        .join(sensor_codes, group_keys)
        .select(
            *group_keys,
            *count_aggs,
            mean(col("minutes_sum"), col("timed_alerts"), 1).alias(
                "avg_resolution_minutes"
            ),
            when(col("severity") >= SLA_SEVERITY, compliance).alias(
                "sla_compliance_pct"
            ),
            "involved_sensors",
        )
        .orderBy(desc("severity"), desc("total_alerts"), "city_name", "alert_type")
    )


def alert_reading_context(
    alerts: DataFrame, readings: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each alert with its sensor's latest reading as of the alert time and totals over the trailing ``span``.

    Two boundary rows per alert, one at each end of the window, are unioned with the readings. The totals are the
    difference between the running sums at those rows, which avoids a range join between alerts and readings.
    """
    raised_micros = unix_micros("alert_raised_at")
    is_window_end = col("sign") > 0
    boundary_rows = alerts.withColumn("sign", explode(array(lit(1), lit(-1)))).select(
        "sensor_id",
        col("alert_id").alias("row_id"),
        when(is_window_end, raised_micros + 1)
        .otherwise(raised_micros - micros(span))
        .alias("at"),
        "sign",
        "trigger_value",
    )
    reading_rows = readings.select(
        "sensor_id",
        col("reading_id").alias("row_id"),
        unix_micros("reading_at").alias("at"),
        "reading_value",
        "is_anomaly",
    )
    is_reading = col("sign").isNull()
    sums = {
        "readings_24h": is_reading.cast("long"),
        "anomalies_24h": col("is_anomaly").cast("long"),
        "value_sum": col("reading_value"),
    }
    reading_struct = when(is_reading, struct("at", "row_id", "reading_value"))
    timeline = reading_rows.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        with_preceding_totals(
            timeline,
            ["sensor_id"],
            "at",
            "row_id",
            sums=sums,
            maxima={"latest": reading_struct},
        )
        .filter(~is_reading)
        .groupBy(col("row_id").alias("alert_id"), "sensor_id", "trigger_value")
        .agg(
            *[
                F.sum(when(is_window_end, col(name)).otherwise(-col(name))).alias(name)
                for name in sums
            ],
            F.max("latest").alias("latest"),
        )
        .select(
            "alert_id",
            "sensor_id",
            col("latest.row_id").alias("reading_id"),
            timestamp_micros("latest.at").alias("reading_at"),
            "latest.reading_value",
            (col("latest.reading_value") == col("trigger_value")).alias(
                "matches_trigger"
            ),
            "readings_24h",
            "anomalies_24h",
            mean(col("value_sum"), col("readings_24h"), 4).alias("avg_value_24h"),
        )
    )


def alert_recoveries(
    alerts: DataFrame, normal_readings: DataFrame, span: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Return each alert with its sensor's first normal reading within ``span`` after it was raised, if any.

    This is a forward as-of join. Timestamps are negated so the next reading can be found with a running maximum.
    """
    negated_micros = col("at")
    alert_rows = alerts.select(
        "sensor_id",
        col("alert_id").alias("row_id"),
        (-unix_micros("alert_raised_at")).alias("at"),
    )
    # Most readings are far from any alert on their sensor, so filter by time bucket to avoid sorting them.
    bucket = time_bucket_index("alert_raised_at", span)
    alert_buckets = materialize(
        alerts.select(
            "sensor_id", explode(array(bucket, bucket + 1)).alias("slot")
        ).distinct()
    )
    bucketed_readings = normal_readings.withColumn(
        "slot", time_bucket_index("reading_at", span)
    )
    reading_rows = checkpoint(
        bucketed_readings.join(alert_buckets, ["sensor_id", "slot"], "left_semi")
    ).select(
        "sensor_id",
        bitwise_not("reading_id").alias("row_id"),
        (-unix_micros("reading_at")).alias("at"),
        "reading_value",
    )
    is_reading = col("reading_value").isNotNull()
    maxima = {"next": when(is_reading, struct("at", "row_id", "reading_value"))}
    timeline = reading_rows.unionByName(alert_rows, allowMissingColumns=True)
    return (
        with_preceding_totals(timeline, ["sensor_id"], "at", "row_id", maxima=maxima)
        .filter(~is_reading)
        .withColumn(
            "next", when(negated_micros - col("next.at") <= micros(span), col("next"))
        )
        .select(
            col("row_id").alias("alert_id"),
            "sensor_id",
            timestamp_micros(-negated_micros).alias("alert_raised_at"),
            bitwise_not("next.row_id").alias("recovery_reading_id"),
            timestamp_micros(-col("next.at")).alias("recovered_at"),
            col("next.reading_value").alias("recovery_value"),
        )
    )


def open_alert_backlog(
    alerts: DataFrame, sensors: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each city's open and overdue counts and oldest open alert time at whole hours from ``start`` to ``end``.

    Each alert emits delta rows only for the hours when it opens, becomes overdue and closes, so its cost does not
    depend on how long it stayed open. Each city's window partition holds at most one row per hour of the period.
    """

    def ceil_hour_index(timestamp: Column | str) -> Column:
        return floor_div(unix_micros(timestamp) + (micros(HOUR) - 1), micros(HOUR))

    start_hour = ceil_hour_index(timestamp_lit(start))
    stop_hour = time_bucket_index(timestamp_lit(end), HOUR) + 1
    overdue_hour = (
        time_bucket_index(
            shift_timestamp("alert_raised_at", timedelta(minutes=MINOR_BREACH_MINUTES)),
            HOUR,
        )
        + 1
    )
    open_intervals = (
        alerts.filter("NOT is_resolved OR alert_resolved_at IS NOT NULL")
        .withColumns(
            {
                "opens": greatest(ceil_hour_index("alert_raised_at"), start_hour),
                "closes": least(
                    when(col("is_resolved"), ceil_hour_index("alert_resolved_at")),
                    stop_hour,
                ),
            }
        )
        .filter("opens < closes")
        .withColumn("falls_due", least(greatest(overdue_hour, start_hour), "closes"))
        .join(sensors, "sensor_id")
    )
    deltas = (
        open_intervals.selectExpr(
            "city_id",
            """stack(3, opens, 1, 0, NULL, falls_due, 0, 1, NULL, closes, -1, -1, alert_raised_at)
               AS (hour, opened, overdue, raised_at)""",
        )
        .groupBy("city_id", "hour")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            F.min("raised_at").alias("raised_at"),
        )
    )
    running_window = Window.partitionBy("city_id").orderBy("hour")
    # While any alert is open, the oldest open alert is the earliest raised among those that close in a later hour.
    following_window = (
        Window.partitionBy("city_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backlog_metrics = {
        "open_alerts": F.sum("opened").over(running_window),
        "overdue_alerts": F.sum("overdue").over(running_window),
        "oldest_raised_at": F.min("raised_at").over(following_window),
    }
    return (
        deltas.withColumns(
            {**backlog_metrics, "next_change": lead("hour").over(running_window)}
        )
        .filter("open_alerts > 0")
        .withColumn("hour", explode(expr("sequence(hour, next_change - 1)")))
        .select(
            "city_id",
            time_bucket_start(col("hour"), HOUR).alias("checked_at"),
            *backlog_metrics,
        )
    )


def _get_sensor_cities(sensors: DataFrame, cities: DataFrame) -> DataFrame:
    return sensors.join(cities, "city_id").select(
        "sensor_id", "sensor_code", "city_id", "city_name"
    )


def _select_alert_types(alert_types: DataFrame) -> DataFrame:
    return alert_types.select(
        "alert_type_id", col("type_name").alias("alert_type"), "severity"
    )
