"""Business rules for city health scores, sensor status and alert SLA classification."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    try_element_at,
    when,
)

from streetgauge.functions.clock import timestamp_lit, count_minute_boundaries
from streetgauge.functions.text import normalize_code

# Points deducted from a city's health score per anomalous reading of each scored type, and per open alert.
ANOMALY_PENALTIES = {"AIR_QUALITY": 5, "TRAFFIC": 3, "NOISE": 2}
OPEN_ALERT_PENALTY = 10
MAX_HEALTH_SCORE = 100

# Maximum time since the last reading before a sensor is considered stale.
STALE_AFTER = timedelta(minutes=15)

# Resolution time limits for meeting the SLA and for a minor breach, and the minimum severity the SLA applies to.
SLA_MINUTES = 30
MINOR_BREACH_MINUTES = 120
SLA_SEVERITY = 3


def anomaly_penalty(type_code: Column | str) -> Column:
    """Return the penalty for one anomaly of this sensor type, or 0 for unscored types."""
    penalty_map = create_map(
        *[lit(item) for pair in ANOMALY_PENALTIES.items() for item in pair]
    )
    return coalesce(try_element_at(penalty_map, normalize_code(type_code)), lit(0))


def health_score(anomaly_points: Column, open_alerts: Column) -> Column:
    return greatest(
        MAX_HEALTH_SCORE - anomaly_points - OPEN_ALERT_PENALTY * open_alerts, lit(0)
    ).cast("int")


def classify_sensor_status(
    as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> Column:
    """Derive sensor status from the ``last_reading_at``, ``latest_is_anomaly`` and ``active_alerts`` columns."""
    return (
        when(col("last_reading_at").isNull(), "OFFLINE")
        .when(col("last_reading_at") < timestamp_lit(as_of - stale_after), "STALE")
        .when(col("latest_is_anomaly"), "ANOMALY")
        .when(col("active_alerts") > 0, "ALERT")
        .otherwise("HEALTHY")
    )


def minutes_to_resolve() -> Column:
    """Return the minutes between an alert's raised and resolved timestamps, regardless of ``is_resolved``."""
    return count_minute_boundaries("alert_raised_at", "alert_resolved_at")


def sla_status() -> Column:
    """Classify an alert's SLA status.

    A resolved alert with no resolution timestamp counts as a major breach because compliance cannot be verified.
    """
    resolution_minutes = minutes_to_resolve()
    return (
        when(~col("is_resolved"), "OPEN")
        .when(resolution_minutes <= SLA_MINUTES, "SLA_MET")
        .when(resolution_minutes <= MINOR_BREACH_MINUTES, "SLA_BREACHED_MINOR")
        .otherwise("SLA_BREACHED_MAJOR")
    )
