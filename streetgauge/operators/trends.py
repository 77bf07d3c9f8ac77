"""Time-series trends in sensor readings.

All window functions here run over hourly aggregates, so partition size is bounded: one row per hour of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    lead,
    lit,
    percent_rank,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from streetgauge.functions.clock import (
    HOUR,
    hour_of_day,
    hour_start,
    time_bucket_index,
    time_bucket_start,
    utc_date,
    weekday_name,
    weekday_number,
)
from streetgauge.functions.decimals import mean
from streetgauge.functions.text import normalize_code, matches_code
from streetgauge.operators.fleet import with_sensor_type
from streetgauge.operators.rollups import (
    CITY_TYPE_KEYS,
    merge_totals,
    mean_value,
    aggregate_totals_by,
    aggregate_sensor_totals,
)
from streetgauge.plans.staging import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Hours of the day in each traffic period. All other hours are classified as SHOULDER.
TRAFFIC_PERIODS = {
    "MORNING_PEAK": (6, 7, 8, 9),
    "EVENING_PEAK": (16, 17, 18, 19),
    "OFF_PEAK": (22, 23, 0, 1, 2, 3, 4, 5),
}


def hourly_trend(
    readings: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    cities: DataFrame,
    added: DataFrame | None = None,
) -> DataFrame:
    """Compute hourly statistics per city and type, with rolling means, deltas and percentile rank within the day.

    Window frames are row-based and skip hours without readings, so gaps extend the time they span. Use
    ``compute_gap_filled_hourly_trend`` for fixed-duration frames.
    ``added`` readings are aggregated separately and then merged in, so a query plan that computes the trend both
    with and without them scans ``readings`` only once.
    """
    # The final joins drop these sensors anyway. Filtering early gives ``readings`` the same plan with or without ``added``.
    sensors = sensors.filter("city_id IS NOT NULL AND sensor_type_id IS NOT NULL")
    hour = hour_start("reading_at")
    hourly_totals = aggregate_totals_by(
        readings, sensors, CITY_TYPE_KEYS, hour_bucket=hour
    )
    if added is not None:
        hourly_totals = merge_totals(
            hourly_totals,
            aggregate_totals_by(added, sensors, CITY_TYPE_KEYS, hour_bucket=hour),
            [*CITY_TYPE_KEYS, "hour_bucket"],
        )
    series_window = Window.partitionBy(*CITY_TYPE_KEYS).orderBy("hour_bucket")
    daily_rank_window = Window.partitionBy(
        *CITY_TYPE_KEYS, utc_date("hour_bucket")
    ).orderBy("hourly_avg")
    trend = _with_rolling_means(
        hourly_totals.withColumn("hourly_avg", mean_value(6)),
        series_window,
        rolling_24h_avg=HOURS_PER_DAY,
        rolling_7d_avg=HOURS_PER_WEEK,
    ).withColumns(
        {
            "hoh_delta": _lag_difference(series_window, 1),
            "dod_delta": _lag_difference(series_window, HOURS_PER_DAY),
        }
    )
    trend = trend.withColumn(
        "daily_percentile_rank", percent_rank().over(daily_rank_window)
    )
    return (
        with_sensor_type(trend, sensor_types)
        .join(cities, "city_id")
        .select(
            "city_id",
            "city_name",
            "sensor_type_id",
            "sensor_type",
            "unit",
            "hour_bucket",
            "hourly_avg",
            col("min_value").alias("hourly_min"),
            col("max_value").alias("hourly_max"),
            "reading_count",
            "anomaly_count",
            "rolling_24h_avg",
            "rolling_7d_avg",
            "hoh_delta",
            "dod_delta",
            "daily_percentile_rank",
        )
    )


def compute_gap_filled_hourly_trend(
    readings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Build a time series per city and type with a row for every hour from its first reading to its last.

    For hours without readings, ``hourly_avg`` is null and ``filled_avg`` is linearly interpolated.
    """
    series_window = Window.partitionBy(*CITY_TYPE_KEYS).orderBy("hour")
    observed = (
        aggregate_totals_by(
            readings,
            sensors,
            CITY_TYPE_KEYS,
            hour=time_bucket_index("reading_at", HOUR),
        )
        .withColumn("left_avg", mean_value(6))
        .withColumns(
            {
                "right_avg": lead("left_avg").over(series_window),
                "gap": coalesce(
                    lead("hour").over(series_window) - col("hour"), lit(1)
                ).cast("int"),
            }
        )
    )
    has_readings = col("step") == 0
    interpolated_avg = mean(
        expr("left_avg * (gap - step) + right_avg * step"), col("gap"), 6
    )
    filled = observed.withColumn(
        "step", explode(expr("sequence(0, gap - 1)"))
    ).withColumns(
        {
            "hour": col("hour") + col("step"),
            "reading_count": when(has_readings, col("reading_count")).otherwise(0),
            "hourly_avg": when(has_readings, col("left_avg")),
            "filled_avg": when(has_readings, col("left_avg")).otherwise(
                interpolated_avg
            ),
        }
    )
    return _with_rolling_means(
        filled, series_window, rolling_24h_avg=HOURS_PER_DAY
    ).select(
        *CITY_TYPE_KEYS,
        time_bucket_start(col("hour"), HOUR).alias("hour_bucket"),
        "reading_count",
        "hourly_avg",
        "filled_avg",
        "rolling_24h_avg",
        _lag_difference(series_window, HOURS_PER_DAY).alias("dod_delta"),
    )


def compute_snapshot_trend(snapshots: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Return snapshots with the change in mean since the previous snapshot, sorted by city and then newest first."""
    previous_avg = F.lag("avg_value").over(
        Window.partitionBy(*CITY_TYPE_KEYS).orderBy("snapshot_hour")
    )
    return (
        with_sensor_type(snapshots, sensor_types)
        .select(
            *CITY_TYPE_KEYS,
            "snapshot_hour",
            "sensor_type",
            "unit",
            "avg_value",
            "min_value",
            "max_value",
            "reading_count",
            "alert_count",
            (col("avg_value") - previous_avg).cast("decimal(20,4)").alias("hoh_change"),
        )
        .orderBy("city_id", desc("snapshot_hour"), "sensor_type", "sensor_type_id")
    )


def sensor_performance(
    readings: DataFrame, fleet: DataFrame, countries: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the latest ``limit`` rows of per-sensor hourly statistics."""
    return (
        aggregate_sensor_totals(readings, hour_bucket=hour_start("reading_at"))
        .join(fleet.join(countries, "country_id"), "sensor_id")
        .orderBy(desc("hour_bucket"), "sensor_code", "sensor_id")
        .limit(limit)
        .select(
            "sensor_code",
            col("sensor_type").alias("metric_type"),
            "city_name",
            "country_name",
            "hour_bucket",
            mean_value(6).alias("avg_value"),
            col("max_value").alias("peak_value"),
            col("reading_count").alias("total_packets"),
            col("anomaly_count").alias("anomalies"),
            "unit",
        )
    )


def build_traffic_heatmap(
    readings: DataFrame, fleet: DataFrame, type_code: str = "TRAFFIC"
) -> DataFrame:
    """Compute mean and peak traffic per city name, weekday and hour of day, labelled with the traffic period."""
    totals = aggregate_totals_by(
        readings,
        materialize(
            fleet.filter(matches_code("sensor_type", type_code)).select(
                "sensor_id", "city_name"
            )
        ),
        ["city_name"],
        day_num=weekday_number("reading_at"),
        hour_of_day=hour_of_day("reading_at"),
    )
    period_labels = [
        when(col("hour_of_day").isin(*hours), name)
        for name, hours in TRAFFIC_PERIODS.items()
    ]
    return totals.select(
        weekday_name(col("day_num")).alias("day_of_week"),
        "day_num",
        "hour_of_day",
        "city_name",
        mean_value(0).cast("long").alias("avg_traffic"),
        F.round("max_value").cast("long").alias("peak_traffic"),
        col("reading_count").alias("sample_count"),
        coalesce(*period_labels, lit("SHOULDER")).alias("period_type"),
    ).orderBy("day_num", "hour_of_day", "city_name")


def compute_traffic_air_correlation(
    readings: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    max_lag_hours: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of hourly traffic with air quality ``lag_hours`` later, per city and lag.

    Anomalous readings are excluded. The coefficient is null if there are fewer than three pairs or either series
    is constant.
    """
    sensor_lookup = materialize(
        with_sensor_type(sensors, sensor_types)
        .filter(normalize_code("sensor_type").isin("TRAFFIC", "AIR_QUALITY"))
        .select(
            "sensor_id",
            "city_id",
            matches_code("sensor_type", "TRAFFIC").alias("is_traffic"),
        )
    )
    hourly_totals = aggregate_totals_by(
        readings.filter("NOT is_anomaly"),
        sensor_lookup,
        ["city_id", "is_traffic"],
        hour=time_bucket_index("reading_at", HOUR),
    ).withColumn("level", mean_value(6).cast("double"))

    city_window = Window.partitionBy("city_id").orderBy("hour")
    air_quality = F.max(when(~col("is_traffic"), col("level")))
    air_quality_by_lag = array(
        *[
            air_quality.over(city_window.rangeBetween(lag, lag))
            for lag in range(max_lag_hours + 1)
        ]
    )
    return (
        hourly_totals.withColumn("air_later", air_quality_by_lag)
        .filter("is_traffic")
        .select(
            "city_id",
            col("level").alias("traffic"),
            posexplode("air_later").alias("lag_hours", "air"),
        )
        .filter("air IS NOT NULL")
        .groupBy("city_id", "lag_hours")
        .agg(
            count("*").alias("pair_count"),
            when(
                expr(
                    "count(*) > 2 AND min(traffic) < max(traffic) AND min(air) < max(air)"
                ),
                try_divide(
                    covar_pop("traffic", "air"),
                    stddev_pop("traffic") * stddev_pop("air"),
                ),
            ).alias("correlation"),
        )
    )


def _with_rolling_means(
    hourly_totals: DataFrame, series_window: WindowSpec, **frame_sizes: int
) -> DataFrame:
    """Add a rolling mean of ``hourly_avg`` for each frame size, given in rows.

    Each mean uses a difference of running sums, so its cost does not depend on the frame size.
    """
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        "_sum": F.sum("hourly_avg").over(running_window),
        "_count": count("hourly_avg").over(running_window),
    }
    frame_totals = {
        name
        + total_col: col(total_col)
        - F.lag(total_col, frame_size, 0).over(series_window)
        for name, frame_size in frame_sizes.items()
        for total_col in running_totals
    }
    means = {
        name: mean(col(f"{name}_sum"), col(f"{name}_count"), 6) for name in frame_sizes
    }
    return (
        hourly_totals.withColumns(running_totals)
        .withColumns(frame_totals)
        .withColumns(means)
        .drop(*running_totals, *frame_totals)
    )


def _lag_difference(series_window: WindowSpec, offset: int) -> Column:
    return (col("hourly_avg") - F.lag("hourly_avg", offset).over(series_window)).cast(
        "decimal(24,6)"
    )
