"""Jobs that build the dashboard's views and JSON responses.

Jobs that write JSON take an ``output`` directory, which must not already exist. By default they create a new
directory under the warehouse's ``reports`` and log its path.

Views over the full reading history accept ``earlier``, the reading table snapshot used by a previous version of the
view. It never affects the results, but lets a query over several versions scan their shared readings only once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, zeroifnull

from streetgauge.functions.clock import (
    HOUR,
    MINUTE,
    from_micros,
    timestamp_lit,
    micros,
    truncate_to_hour,
)
from streetgauge.functions.health import STALE_AFTER
from streetgauge.jobs import ingest
from streetgauge.jobs.common import register_view, clock, read_fleet
from streetgauge.operators import (
    alerts,
    cities,
    fleet,
    readings,
    rollups,
    status,
    trends,
)
from streetgauge.plans.concurrency import run_concurrently
from streetgauge.plans.staging import checkpoint, materialize
from streetgauge.sources import exports
from streetgauge.sources.schemas import (
    ALERT,
    ALERT_TYPE,
    CITY,
    COUNTRY,
    READING,
    SENSOR,
    SENSOR_TYPE,
    SNAPSHOT,
)
from streetgauge.sources.table import Table
from streetgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each view to the (group-by column, column to sum) pair used for its summary metrics.
_HEADLINE_COLUMNS = {
    "sensor_status": ("sensor_status", "active_alerts"),
    "hourly_trend": ("sensor_type", "reading_count"),
    "city_health_scorecard": ("country_name", "health_score"),
    "alert_response": ("sla_status", "resolution_minutes"),
}


def sensor_status(
    spark: SparkSession,
    data_dir: str,
    earlier: Table | None = None,
    *,
    as_of: datetime | None = None,
    stale_minutes: int = STALE_AFTER // MINUTE,
) -> DataFrame:
    """Return each sensor's latest reading, open alerts and status, and register the ``sensor_status`` view."""
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    latest_df = readings.latest_readings(*_read_base_and_appended(warehouse, earlier))
    status_df = status.sensor_status(
        read_fleet(warehouse),
        latest_df,
        warehouse.read(ALERT),
        as_of,
        stale_minutes * MINUTE,
    )
    return register_view(status_df, "sensor_status")


def hourly_trend(
    spark: SparkSession, data_dir: str, earlier: Table | None = None
) -> DataFrame:
    """Return hourly statistics and rolling means per city and sensor type, and register the ``hourly_trend`` view."""
    warehouse = Warehouse.open(spark, data_dir)
    base_df, appended_df = _read_base_and_appended(warehouse, earlier)
    trend_df = trends.hourly_trend(
        base_df, *map(warehouse.read, (SENSOR, SENSOR_TYPE, CITY)), added=appended_df
    )
    return register_view(trend_df, "hourly_trend")


def city_health_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    hours: int = 24,
) -> DataFrame:
    """Score and rank each city's health over the last ``hours``, and register the ``city_health_scorecard`` view."""
    warehouse = Warehouse.open(spark, data_dir)
    since = clock(as_of) - hours * HOUR
    scorecard_df = cities.build_health_scorecard(
        *map(warehouse.read, (CITY, COUNTRY, SENSOR, SENSOR_TYPE)),
        readings=warehouse.read(READING, since=since),
        alerts=warehouse.read(ALERT, since=since),
    )
    return register_view(scorecard_df, "city_health_scorecard")


def alert_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's resolution time and SLA status, and register the ``alert_response`` view."""
    return register_view(
        _alert_response(Warehouse.open(spark, data_dir)).drop("city_id"),
        "alert_response",
    )


def refresh_views(
    spark: SparkSession,
    data_dir: str,
    earlier: Table | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Re-register the four temporary views and return their summary metrics.

    Each view reads a snapshot of the tables taken at creation, so a running report never sees a partial write. Call
    this after a job modifies the tables. The metrics are a ``row_count`` and a ``total`` per ``label``: open alerts by
    sensor status, readings by sensor type, health scores by country, and resolution minutes by SLA status.
    """
    builders = _view_builders(clock(as_of), earlier)
    summary_dfs = [
        builders[view](spark, data_dir)
        .groupBy(lit(view).alias("view_name"), col(group_col).alias("label"))
        .agg(
            count("*").alias("row_count"), zeroifnull(F.sum(measure_col)).alias("total")
        )
        for view, (group_col, measure_col) in _HEADLINE_COLUMNS.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def live_views(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Apply pending alert resolutions, then ingest queued readings, refreshing the four views after each step.

    Returns the summary metrics from ``refresh_views`` for the ``start``, ``resolved`` and ``ingested`` stages.
    """
    root, as_of = Warehouse.open(spark, data_dir).reopenable_root(), clock(as_of)
    base_table = Warehouse.open(spark, root).table(READING)

    def refresh_and_summarize(stage: str) -> DataFrame:
        return refresh_views(spark, root, base_table, as_of=as_of).select(
            lit(stage).alias("stage"), "*"
        )

    start_df = refresh_and_summarize("start")
    ingest.resolve_alerts(spark, root)
    resolved_df = refresh_and_summarize("resolved")
    ingest.ingest_readings(spark, root, as_of=as_of)
    summary_df = start_df.union(resolved_df).union(refresh_and_summarize("ingested"))
    # Materialize each view's three versions together so they share scans. A single plan for all twelve would be
    # expensive for adaptive query execution to re-optimize.
    return reduce(
        DataFrame.union,
        [
            materialize(summary_df.filter(col("view_name") == view))
            for view in _HEADLINE_COLUMNS
        ],
    )


def city_dashboard(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Publish the four views as gold tables with the same as-of time, and return a per-city overview of them."""
    warehouse, as_of = Warehouse.open(spark, data_dir), clock(as_of)

    def publish(name: str, view_df: DataFrame) -> None:
        warehouse.publish(name, view_df.withColumn("as_of", timestamp_lit(as_of)))

    run_concurrently(
        spark,
        lambda: publish("sensor_status", sensor_status(spark, data_dir, as_of=as_of)),
        lambda: publish("hourly_trend", hourly_trend(spark, data_dir)),
        lambda: publish(
            "city_health_scorecard", city_health_scorecard(spark, data_dir, as_of=as_of)
        ),
        lambda: publish("alert_response", _alert_response(warehouse)),
    )
    return cities.build_city_overview(
        *map(
            warehouse.published,
            ("city_health_scorecard", "sensor_status", "alert_response"),
        )
    )


def sensor_status_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    statuses: Sequence[str] = (),
    city_id: int | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one JSON response of matching sensors for each of ``statuses``, and return the union of the records.

    If ``statuses`` is empty, a single response covers all statuses.
    """
    output = output or Warehouse.open(spark, data_dir).new_report_path("sensor_status")
    status_df = checkpoint(sensor_status(spark, data_dir, as_of=clock(as_of)))
    response_dfs = []
    for status_filter in statuses or [None]:
        filtered_df = status.filter_status_board(status_df, city_id, status_filter)
        response_dfs.append(
            filtered_df.withColumn(
                "json_line", exports.to_camel_case_json(filtered_df.columns)
            )
        )
        exports.write_lines(
            response_dfs[-1],
            "json_line",
            f"{output}/{(status_filter or 'all').strip().lower()}",
        )
    return reduce(DataFrame.union, response_dfs)


def readings_page(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    type_code: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    anomalies_only: bool = False,
    page: int = 1,
    size: int = readings.DEFAULT_PAGE_SIZE,
    always_total: bool = False,
) -> DataFrame:
    """Return one page of readings, newest first, with the total match count. ``start`` and ``end`` are inclusive.

    A page past the end is empty and so has no ``total_count``. With ``always_total``, it instead contains one
    placeholder row with ``total_count`` set and all other columns null.
    """
    warehouse = Warehouse.open(spark, data_dir)
    result = readings.readings_page(
        warehouse.read(READING, since=start, until=end and end + datetime.resolution),
        read_fleet(warehouse),
        city_id=city_id,
        type_code=type_code,
        anomalies_only=anomalies_only,
        page=page,
        size=size,
    )
    log.info(
        "Page %d of size %d, out of %d matching readings",
        result.number,
        result.size,
        result.total_count,
    )
    if always_total and (result.number - 1) * result.size >= result.total_count:
        total_df = spark.range(1).select(
            lit(result.total_count).cast("bigint").alias("total_count")
        )
        return result.rows.unionByName(total_df, allowMissingColumns=True)
    return result.rows


def city_snapshot_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    city_id: int | None = None,
    as_of: datetime | None = None,
    hours: int = 24,
    output: str | None = None,
) -> DataFrame:
    """Write the stored snapshots from the last ``hours`` and their deltas as JSON, and return them.

    If the snapshot table is empty, it is backfilled first.
    """
    warehouse = Warehouse.open(spark, data_dir)
    as_of = clock(as_of)
    if warehouse.read(SNAPSHOT).isEmpty():
        rollups.upsert_snapshots(
            warehouse,
            rollups.build_hourly_snapshots(*map(warehouse.read, (READING, SENSOR))),
            as_of,
        )
    snapshots_df = warehouse.read(SNAPSHOT, since=as_of - hours * HOUR)
    if city_id is not None:
        snapshots_df = snapshots_df.filter(col("city_id") == city_id)
    trend_df = trends.compute_snapshot_trend(snapshots_df, warehouse.read(SENSOR_TYPE))
    exports.export_json(
        trend_df, output or warehouse.new_report_path("city_snapshot_trend")
    )
    return trend_df


def sensor_performance(
    spark: SparkSession, data_dir: str, *, limit: int = 100, output: str | None = None
) -> DataFrame:
    """Write the latest ``limit`` rows of per-sensor hourly statistics as JSON and return them."""
    warehouse = Warehouse.open(spark, data_dir)
    latest_micros = (
        warehouse.read(READING).agg(F.max(unix_micros("reading_at"))).first()[0]
    )
    # The last day of data almost always yields enough rows. If not, fall back to aggregating the full history.
    for since in (
        truncate_to_hour(from_micros(max(latest_micros or 0, 0) - 24 * micros(HOUR))),
        None,
    ):
        readings_df = warehouse.read(READING, since=since)
        stats_df = checkpoint(
            trends.sensor_performance(
                readings_df, read_fleet(warehouse), warehouse.read(COUNTRY), limit
            )
        )
        if stats_df.count() == limit:
            break
    exports.export_json(
        stats_df, output or warehouse.new_report_path("sensor_performance")
    )
    return stats_df


def city_sensors_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one nested JSON document per city, with its active sensors and their latest readings."""
    warehouse = Warehouse.open(spark, data_dir)
    latest_df = readings.latest_readings(warehouse.read(READING))
    documents_df = checkpoint(
        fleet.build_city_documents(
            warehouse.read(CITY), read_fleet(warehouse), latest_df
        )
    )
    exports.write_lines(
        documents_df, "city_json", output or warehouse.new_report_path("city_sensors")
    )
    return documents_df


def city_sensors_json_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    part_size: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Write the ``city_sensors_json`` documents in numbered parts of up to ``part_size`` sensors, for large cities."""
    warehouse = Warehouse.open(spark, data_dir)
    latest_df = readings.latest_readings(warehouse.read(READING))
    parts_df = materialize(
        fleet.build_city_document_parts(
            warehouse.read(CITY), read_fleet(warehouse), latest_df, part_size
        )
    )
    exports.write_lines(
        parts_df, "part_json", output or warehouse.new_report_path("city_sensor_parts")
    )
    return parts_df


def export_json(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "alert_response",
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one of the four views as JSON Lines with camelCase keys, and return the written lines."""
    if view not in _HEADLINE_COLUMNS:
        raise ValueError(
            f"view must be one of {', '.join(_HEADLINE_COLUMNS)}, not {view!r}."
        )
    output = output or Warehouse.open(spark, data_dir).new_report_path(view)
    exports.export_json(_view_builders(as_of)[view](spark, data_dir), output)
    return spark.read.text(output).toDF("json_line")


def _view_builders(
    as_of: datetime | None, earlier: Table | None = None
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "sensor_status": partial(sensor_status, earlier=earlier, as_of=as_of),
        "hourly_trend": partial(hourly_trend, earlier=earlier),
        "city_health_scorecard": partial(city_health_scorecard, as_of=as_of),
        "alert_response": alert_response,
    }


def _read_base_and_appended(
    warehouse: Warehouse, earlier: Table | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(base, appended)`` readings if all changes since ``earlier`` were appends, else ``(all, None)``."""
    appended_df = warehouse.table(READING).appended_since(earlier) if earlier else None
    return (
        (warehouse.read(READING), None)
        if appended_df is None
        else (earlier.read(), appended_df)
    )


def _alert_response(warehouse: Warehouse) -> DataFrame:
    return alerts.alert_response(
        *map(warehouse.read, (ALERT, SENSOR, CITY, ALERT_TYPE))
    )
