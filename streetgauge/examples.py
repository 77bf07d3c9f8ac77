"""Example invocations of jobs that need a reference time or request parameters, configured for the sample exports.

The sample history ends on 31 January 2024, and the pending input arrives during that day. Jobs not listed here
produce useful results on the samples with their default options.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from streetgauge.functions.clock import DAY, HOUR
from streetgauge.jobs import (
    dashboard,
    documents,
    ingest,
    models,
    reports,
    rollups,
    streams,
    upkeep,
)

MID_JANUARY = datetime(2024, 1, 15, tzinfo=UTC)
REPORT_TIME = datetime(2024, 1, 31, tzinfo=UTC)
RETENTION_TIME = REPORT_TIME + 6 * HOUR
INGEST_TIME = REPORT_TIME + DAY


def touch_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.touch_sensors(spark, data_dir, as_of=INGEST_TIME)


def bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bulk_ingest(spark, data_dir, as_of=INGEST_TIME)


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.backfill_snapshots(spark, data_dir, as_of=REPORT_TIME)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_summary(spark, data_dir, as_of=REPORT_TIME)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.load_warehouse(spark, data_dir, as_of=REPORT_TIME)


def register_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.register_sensors(spark, data_dir, as_of=INGEST_TIME)


def expire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.expire_events(spark, data_dir, as_of=RETENTION_TIME)


def archive_cold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.archive_cold_events(spark, data_dir, as_of=RETENTION_TIME)


def sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sensor_status(spark, data_dir, as_of=REPORT_TIME)


def city_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.city_health_scorecard(spark, data_dir, as_of=REPORT_TIME)


def refresh_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.refresh_views(spark, data_dir, as_of=REPORT_TIME)


def live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.live_views(spark, data_dir, as_of=REPORT_TIME)


def city_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.city_dashboard(spark, data_dir, as_of=REPORT_TIME)


def sensor_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sensor_status_lookup(
        spark, data_dir, statuses=["offline", "alert"], as_of=REPORT_TIME
    )


def readings_page(spark: SparkSession, data_dir: str) -> DataFrame:
    noon = REPORT_TIME - 12 * HOUR
    return dashboard.readings_page(
        spark, data_dir, type_code="air_quality", start=MID_JANUARY, end=noon, page=2
    )


def city_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.city_snapshot_trend(spark, data_dir, as_of=REPORT_TIME)


def city_sensors_json_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.city_sensors_json_parts(spark, data_dir, part_size=20)


def reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reading_context(spark, data_dir, as_of=REPORT_TIME)


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sensor_uptime(spark, data_dir, as_of=REPORT_TIME)


def top_anomalous_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_anomalous_sensors(spark, data_dir, as_of=REPORT_TIME)


def city_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_type_rollup(spark, data_dir, as_of=REPORT_TIME)


def daily_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_health_history(spark, data_dir, as_of=REPORT_TIME)


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_heatmap(spark, data_dir, as_of=REPORT_TIME)


def hourly_trend_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_trend_by_clock(spark, data_dir, as_of=REPORT_TIME)


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sla_compliance(spark, data_dir, as_of=REPORT_TIME)


def open_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_alert_backlog(spark, data_dir, as_of=REPORT_TIME)


def sensors_near(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.sensors_near(spark, data_dir, longitude=28.0473, latitude=-26.2041)


def search_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.search_sensors(spark, data_dir, query="highway traffic N1")


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_events(
        spark, data_dir, sensor_type="AIR_QUALITY", max_value=100.0, since=MID_JANUARY
    )


def event_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.event_hourly_stats(spark, data_dir, as_of=REPORT_TIME)


def event_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.event_facets(spark, data_dir, as_of=REPORT_TIME)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.value_histogram(spark, data_dir, as_of=REPORT_TIME)


def tag_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.tag_anomaly_rates(spark, data_dir, as_of=REPORT_TIME)


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.seasonal_anomalies(spark, data_dir, as_of=REPORT_TIME)


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.anomaly_classifier(spark, data_dir, as_of=REPORT_TIME)


def sla_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sla_breach_model(spark, data_dir, as_of=REPORT_TIME)


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hourly_forecast(spark, data_dir, as_of=REPORT_TIME)


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_sensor_status(spark, data_dir, as_of=REPORT_TIME)


def stream_offline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_offline_alerts(spark, data_dir, as_of=REPORT_TIME)
