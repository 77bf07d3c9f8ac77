"""Shared job helpers for resolving the as-of time, reading tables and registering views."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from streetgauge.functions.clock import DAY, to_utc
from streetgauge.operators.fleet import enrich_sensors
from streetgauge.sources.schemas import CITY, SENSOR, SENSOR_TYPE
from streetgauge.sources.warehouse import Warehouse


def clock(as_of: datetime | None) -> datetime:
    """Return ``as_of`` in UTC, defaulting to the current time. Pass an explicit value for reproducible runs."""
    return datetime.now(UTC) if as_of is None else to_utc(as_of)


def read_fleet(warehouse: Warehouse) -> DataFrame:
    return enrich_sensors(
        warehouse.read(SENSOR), warehouse.read(SENSOR_TYPE), warehouse.read(CITY)
    )


def last_complete_days(as_of: datetime | None, num_days: int) -> tuple[date, date]:
    """Return the inclusive start and end dates of the last ``num_days`` complete days before ``as_of``."""
    today = clock(as_of).date()
    return today - num_days * DAY, today - DAY


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
