"""Row-level views of readings: enrichment, latest per sensor, pagination and window statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    stddev_samp,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from streetgauge.functions.clock import (
    HOUR,
    hour_of_day,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from streetgauge.functions.decimals import mean
from streetgauge.functions.text import matches_code
from streetgauge.plans.running import with_running_totals, with_row_frames
from streetgauge.plans.staging import materialize

DEFAULT_PAGE_SIZE = 50
FALLBACK_PAGE_SIZE = 10
MAX_PAGE_SIZE = 1000

# An offset pulls all skipped rows into a single task. Above this limit, rows are numbered in parallel instead.
LARGEST_OFFSET = 20_000

SHORT_WINDOW_ROWS = 3
LONG_WINDOW_ROWS = 48


def enrich_readings(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Add sensor, type and city attributes and the UTC date and hour, dropping readings from unknown sensors."""
    return readings.join(materialize(fleet), "sensor_id").select(
        "reading_id",
        "sensor_id",
        "sensor_code",
        "city_id",
        "city_name",
        "sensor_type",
        "unit",
        "reading_value",
        "reading_at",
        utc_date("reading_at").alias("reading_date"),
        hour_of_day("reading_at").alias("reading_hour"),
        "is_anomaly",
        "raw_payload",
    )


def latest_readings(readings: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """Return the latest reading for each sensor, breaking ties by highest id. Supports streaming DataFrames.

    Readings in ``added`` are treated like any others. They are merged in after ``readings`` is aggregated, so a plan
    that uses the result both with and without them scans ``readings`` only once.
    """
    reading_struct = struct(
        col("reading_at").alias("last_reading_at"),
        col("reading_id").alias("latest_reading_id"),
        col("reading_value").alias("latest_value"),
        col("is_anomaly").alias("latest_is_anomaly"),
    )
    latest = readings.groupBy("sensor_id").agg(F.max(reading_struct).alias("latest"))
    if added is not None:
        candidates = latest.union(added.select("sensor_id", reading_struct))
        latest = candidates.groupBy("sensor_id").agg(F.max("latest").alias("latest"))
    return latest.select("sensor_id", "latest.*")


@dataclass(frozen=True)
class Page:
    """One page of readings. ``total_count`` is set even if the page is empty."""

    rows: DataFrame
    total_count: int
    number: int
    size: int


def readings_page(
    readings: DataFrame,
    fleet: DataFrame,
    *,
    city_id: int | None = None,
    type_code: str | None = None,
    anomalies_only: bool = False,
    page: int = 1,
    size: int = DEFAULT_PAGE_SIZE,
) -> Page:
    """Return one page of matching readings, newest first. An out-of-range ``page`` or ``size`` is corrected.

    The total is computed from hourly counts, which also identify the hours the page spans. Only those hours are
    rescanned, so payloads are read for them alone and a deep page costs no more than the first.
    """
    page = max(page, 1)
    size = FALLBACK_PAGE_SIZE if size < 1 else min(size, MAX_PAGE_SIZE)
    if city_id is not None:
        fleet = fleet.filter(col("city_id") == city_id)
    if type_code is not None:
        fleet = fleet.filter(matches_code("sensor_type", type_code))
    matches = enrich_readings(
        readings.filter("is_anomaly") if anomalies_only else readings, fleet
    )

    offset = (page - 1) * size
    hourly_counts = matches.groupBy(
        time_bucket_index("reading_at", HOUR).alias("hour")
    ).count()
    newer_count = F.sum("count").over(Window.orderBy(desc("hour"))) - col("count")
    page_bucket = when(
        expr(f"newer + count > {offset} AND newer < {offset + size}"),
        struct("hour", "newer"),
    )
    total_count, oldest_bucket, newest_bucket = (
        hourly_counts.withColumn("newer", newer_count)
        .agg(zeroifnull(F.sum("count")), F.min(page_bucket), F.max(page_bucket))
        .first()
    )

    if newest_bucket:
        start = time_bucket_start(lit(oldest_bucket.hour), HOUR)
        end = time_bucket_start(lit(newest_bucket.hour + 1), HOUR)
        bucket_offset = offset - newest_bucket.newer
        rows = _paginate_newest_first(
            matches.filter((col("reading_at") >= start) & (col("reading_at") < end)),
            bucket_offset,
            size,
        )
    else:
        rows = matches.limit(0)
    rows = rows.drop("sensor_id", "city_id", "reading_date", "reading_hour")
    return Page(
        rows.withColumn("total_count", lit(total_count).cast("long")),
        total_count,
        page,
        size,
    )


def _paginate_newest_first(readings: DataFrame, offset: int, size: int) -> DataFrame:
    sort_order = [desc("reading_at"), desc("reading_id")]
    if offset <= LARGEST_OFFSET:
        return readings.orderBy(*sort_order).offset(offset).limit(size)
    helper_cols = {
        "_list": lit(0),
        "_age": -unix_micros("reading_at"),
        "_tie": bitwise_not("reading_id"),
    }
    numbered = with_running_totals(
        readings.withColumns(helper_cols), ["_list"], ["_age", "_tie"], {"_row": lit(1)}
    )
    return (
        numbered.filter(col("_row").between(offset + 1, offset + size))
        .select(*readings.columns)
        .orderBy(*sort_order)
    )


def compute_reading_context(readings: DataFrame, fleet: DataFrame) -> DataFrame:
    """Compute lag and lead values, rolling statistics, trend and z-score for each reading, partitioned by sensor.

    The z-score divides the deviation from the 3-row mean by the 48-row standard deviation, so it detects sudden
    step changes and ignores gradual drift.
    """
    value = col("reading_value")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_reading": lag(value).over(window),
            "prev2_reading": lag(value, 2).over(window),
            "next_reading": lead(value).over(window),
            "short_sum": F.sum(value).over(
                window.rowsBetween(1 - SHORT_WINDOW_ROWS, 0)
            ),
            "rolling48_stddev": stddev_samp(value.cast("double")).over(
                window.rowsBetween(1 - LONG_WINDOW_ROWS, 0)
            ),
        }

    numbered = with_running_totals(
        readings.select(
            "reading_id", "sensor_id", "reading_at", "reading_value", "is_anomaly"
        ),
        ["sensor_id"],
        ["reading_at", "reading_id"],
        {"position": lit(1), "sum_so_far": value},
    )
    stddev = col("rolling48_stddev")
    # The inner round removes floating-point error, which would otherwise determine which way exact ties are rounded.
    z_score = when(
        stddev > 0, F.round(F.round((value - col("rolling3_avg")) / stddev, 12), 3)
    ).otherwise(0.0)
    prev_value = col("prev_reading")
    trend = (
        when(value > prev_value, "RISING")
        .when(value < prev_value, "FALLING")
        .otherwise("STABLE")
    )
    return (
        with_row_frames(
            numbered,
            ["sensor_id"],
            "position",
            LONG_WINDOW_ROWS - 1,
            1,
            build_window_columns,
        )
        .withColumns(
            {
                "rolling3_avg": mean(
                    col("short_sum"), least("position", lit(SHORT_WINDOW_ROWS)), 6
                ),
                "cumulative_avg": mean(col("sum_so_far"), col("position"), 6),
            }
        )
        .join(materialize(fleet), "sensor_id")
        .select(
            "reading_id",
            "sensor_code",
            "city_name",
            "sensor_type",
            "reading_at",
            "reading_value",
            "is_anomaly",
            "prev_reading",
            "prev2_reading",
            "next_reading",
            "rolling3_avg",
            "cumulative_avg",
            "rolling48_stddev",
            (value - col("cumulative_avg"))
            .cast("decimal(24,6)")
            .alias("deviation_from_baseline"),
            trend.alias("trend_direction"),
            z_score.alias("z_score"),
        )
    )
