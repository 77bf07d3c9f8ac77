"""City-level reporting: health scores, most anomalous sensors and rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    sequence,
    when,
)

from streetgauge.functions.clock import (
    HOUR,
    explode_date_range,
    floor_div,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from streetgauge.functions.decimals import percent
from streetgauge.functions.health import (
    ANOMALY_PENALTIES,
    anomaly_penalty,
    health_score,
)
from streetgauge.functions.text import normalize_code
from streetgauge.operators.fleet import with_sensor_type
from streetgauge.operators.rollups import (
    CITY_TYPE_KEYS,
    mean_value,
    merge_total_aggs,
    aggregate_totals_by,
    aggregate_sensor_totals,
)
from streetgauge.plans.joins import aggregate_with_lookup, with_dense_rank
from streetgauge.plans.staging import checkpoint

HEALTH_COUNTS = ("reading_count", "anomaly_penalty", "open_alerts")
HOURS_PER_WINDOW = 24
WINDOWS_PER_CHUNK = 7 * 24


def build_health_scorecard(
    cities: DataFrame,
    countries: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    readings: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Score and rank every city by the given readings and alerts. A city with no data gets the maximum score."""
    scored_sensors = (
        with_sensor_type(sensors, sensor_types)
        .withColumn("sensor_type", normalize_code("sensor_type"))
        .filter(col("sensor_type").isin(*ANOMALY_PENALTIES))
    )
    metrics = {}
    for type_code in ANOMALY_PENALTIES:
        matches_type = col("sensor_type") == type_code
        metrics[f"{type_code.lower()}_avg"] = F.max(when(matches_type, mean_value(6)))
        metrics[f"{type_code.lower()}_anomalies"] = F.max(
            when(matches_type, col("anomaly_count"))
        )
    reading_stats = (
        aggregate_totals_by(readings, scored_sensors, ["city_id", "sensor_type"])
        .groupBy("city_id")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            F.sum(anomaly_penalty("sensor_type") * col("anomaly_count")).alias(
                "anomaly_penalty"
            ),
        )
    )
    alert_counts = (
        alerts.groupBy("sensor_id")
        .agg(
            count("*").alias("raised"),
            count_if(~col("is_resolved")).alias("unresolved"),
        )
        .join(sensors, "sensor_id")
        .groupBy("city_id")
        .agg(
            F.sum("raised").alias("total_alerts_24h"),
            F.sum("unresolved").alias("open_alerts"),
        )
    )
    scores = (
        cities.join(countries, "country_id")
        .join(reading_stats, "city_id", "left")
        .join(alert_counts, "city_id", "left")
        .fillna(0, ["anomaly_penalty", "total_alerts_24h", "open_alerts"])
        .select(
            "city_id",
            "city_name",
            "country_name",
            *metrics,
            "total_alerts_24h",
            "open_alerts",
            health_score_expr(),
        )
    )
    return with_dense_rank(checkpoint(scores), [], "health_score", "health_rank")


def health_score_expr() -> Column:
    """Build the ``health_score`` column from the ``anomaly_penalty`` and ``open_alerts`` columns."""
    return health_score(col("anomaly_penalty"), col("open_alerts")).alias(
        "health_score"
    )


def build_health_signals(
    readings: DataFrame, alerts: DataFrame, is_open: Column
) -> DataFrame:
    """Union readings and alerts into one schema: ``sensor_id``, ``at``, and ``is_anomaly`` or ``is_open``."""
    reading_rows = readings.select(
        "sensor_id", col("reading_at").alias("at"), "is_anomaly"
    )
    alert_rows = alerts.select(
        "sensor_id", col("alert_raised_at").alias("at"), is_open.alias("is_open")
    )
    return reading_rows.unionByName(alert_rows, allowMissingColumns=True)


def aggregate_health_totals(
    signals: DataFrame, sensors: DataFrame, sensor_types: DataFrame, period: Column
) -> DataFrame:
    """Aggregate ``reading_count``, ``anomaly_penalty`` and ``open_alerts`` per ``city_id`` and ``period``."""
    count_aggs = {
        "reading_count": count("is_anomaly"),
        "anomaly_count": count_if("is_anomaly"),
        "open_alerts": count_if("is_open"),
    }
    per_type = aggregate_with_lookup(
        signals.withColumn("period", period),
        sensors.select("sensor_id", *CITY_TYPE_KEYS),
        "sensor_id",
        ["period"],
        [agg.alias(name) for name, agg in count_aggs.items()],
        [F.sum(name).alias(name) for name in count_aggs],
    )
    return (
        with_sensor_type(per_type, sensor_types, "left")
        .groupBy("city_id", "period")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum(anomaly_penalty("sensor_type") * col("anomaly_count")).alias(
                "anomaly_penalty"
            ),
            F.sum("open_alerts").alias("open_alerts"),
        )
    )


def compute_rolling_health(hourly_totals: DataFrame) -> DataFrame:
    """Compute each city's totals and health score over the 24 hours before every ``window_end``.

    The input is the hourly output of ``aggregate_health_totals``. Windows are partitioned by city and week-long
    chunk, and hours near the end of a chunk are replicated into the next one. Hours are exploded into their windows
    only after that shuffle, so each window is aggregated within a single task.
    """
    hour = col("hour")
    chunk_start = col("chunk") * WINDOWS_PER_CHUNK
    first_end = hour + 1
    last_end = hour + HOURS_PER_WINDOW
    chunks = sequence(
        floor_div(first_end, WINDOWS_PER_CHUNK), floor_div(last_end, WINDOWS_PER_CHUNK)
    )
    window_ends = sequence(
        greatest(first_end, chunk_start),
        least(last_end, chunk_start + WINDOWS_PER_CHUNK - 1),
    )
    return (
        hourly_totals.select(
            "city_id", time_bucket_index("period", HOUR).alias("hour"), *HEALTH_COUNTS
        )
        .withColumn("chunk", explode(chunks))
        .repartition("city_id", "chunk")
        .withColumn("end", explode(window_ends))
        .groupBy("city_id", "chunk", "end")
        .agg(*[F.sum(name).alias(name) for name in HEALTH_COUNTS])
        .select(
            "city_id",
            time_bucket_start(col("end"), HOUR).alias("window_end"),
            *HEALTH_COUNTS,
            health_score_expr(),
        )
    )


def compute_health_history(
    cities: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    readings: DataFrame,
    alerts: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute each city's daily health score and rank, counting alerts raised that day and still open at its end."""
    open_at_midnight = ~col("is_resolved") | (
        utc_date("alert_resolved_at") > utc_date("alert_raised_at")
    )
    signals = build_health_signals(
        readings.filter("is_anomaly"), alerts, open_at_midnight
    )
    totals = aggregate_health_totals(
        signals, sensors, sensor_types, utc_date("at")
    ).withColumnRenamed("period", "score_date")
    previous_score = lag("health_score").over(
        Window.partitionBy("city_id").orderBy("score_date")
    )
    scores = (
        cities.select(
            "city_id", explode_date_range(first_day, last_day).alias("score_date")
        )
        .join(totals, ["city_id", "score_date"], "left")
        .fillna(0, ["anomaly_penalty", "open_alerts"])
        .select(
            "city_id",
            "score_date",
            "anomaly_penalty",
            "open_alerts",
            health_score_expr(),
        )
    )
    score_changes = checkpoint(
        scores.withColumn("score_change", col("health_score") - previous_score)
    )
    ranked = with_dense_rank(
        score_changes, ["score_date"], "health_score", "health_rank"
    )
    return ranked.select(*scores.columns, "health_rank", "score_change")


def top_anomalous_sensors(
    readings: DataFrame, fleet: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the sensors with the ``top_n`` highest anomaly rates per city name, including ties."""
    anomaly_rates = (
        aggregate_sensor_totals(readings)
        .join(fleet, "sensor_id")
        .select(
            "city_name",
            "sensor_code",
            "sensor_type",
            col("reading_count").alias("total_readings"),
            "anomaly_count",
            percent(col("anomaly_count"), col("reading_count"), 2).alias(
                "anomaly_rate_pct"
            ),
        )
    )
    ranked = with_dense_rank(
        checkpoint(anomaly_rates), ["city_name"], "anomaly_rate_pct", "city_rank"
    )
    return ranked.filter(col("city_rank") <= top_n).orderBy(
        "city_name", "city_rank", "sensor_code"
    )


def build_city_type_rollup(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Roll up totals by city name and sensor type, with city subtotals and a grand total.

    Readings are pre-aggregated to one row per sensor, so the row count equals the distinct sensor count.
    """
    level = col("level")
    return (
        aggregate_sensor_totals(readings)
        .join(fleet, "sensor_id")
        .rollup("city_name", "sensor_type")
        .agg(
            grouping_id().alias("level"),
            count("*").alias("sensor_count"),
            *merge_total_aggs(),
        )
        .orderBy(level, "city_name", "sensor_type")
        .select(
            when(level == 0, "DETAIL")
            .when(level == 1, "CITY_SUBTOTAL")
            .otherwise("GRAND_TOTAL")
            .alias("row_type"),
            coalesce("city_name", lit("ALL CITIES")).alias("city_name"),
            coalesce("sensor_type", lit("ALL TYPES")).alias("sensor_type"),
            "sensor_count",
            "reading_count",
            mean_value(2).alias("avg_reading"),
            col("anomaly_count").alias("total_anomalies"),
            percent(col("anomaly_count"), col("reading_count"), 2).alias(
                "anomaly_rate_pct"
            ),
        )
    )


def build_city_overview(
    scorecard: DataFrame, status_board: DataFrame, alert_responses: DataFrame
) -> DataFrame:
    """Return one row per scored city with counts of active sensors by status and alerts by SLA status."""
    sensor_status = col("sensor_status")
    sla_status = col("sla_status")
    sensor_conditions = {
        f"{name.lower()}_sensors": sensor_status == name
        for name in ("HEALTHY", "ALERT", "ANOMALY", "STALE", "OFFLINE")
    }
    alert_conditions = {
        "alerts_open": sla_status == "OPEN",
        "alerts_sla_met": sla_status == "SLA_MET",
        "alerts_sla_breached": sla_status.startswith("SLA_BREACHED"),
    }
    overview = scorecard.select("city_id", "city_name", "health_score", "health_rank")
    for df, conditions in (
        (status_board.filter("is_active"), sensor_conditions),
        (alert_responses, alert_conditions),
    ):
        per_city = df.groupBy("city_id").agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        overview = overview.join(per_city, "city_id", "left").fillna(
            0, list(conditions)
        )
    return overview
