"""Keyed streaming state stored as a changelog, to which only changed rows are appended.

A key's current state is its maximum row, ordered by the non-key columns in schema order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from streetgauge.sources.schemas import Layout
from streetgauge.sources.table import Batch, Table

# Compact a day's superseded rows once it spans this many directories, amortising the rewrite across batches.
WRITES_PER_FOLD = 64


def record_changes(table: Table, changes: DataFrame, batch: Batch | None) -> None:
    table.append(changes, batch)
    if days := table.scattered_days(WRITES_PER_FOLD):
        table.replace(get_current_state(table.read(days=days), table.layout), days=days)


def get_current_state(changes: DataFrame, spec: Layout) -> DataFrame:
    state = F.max(struct(*[name for name in spec.types if name not in spec.key]))
    return (
        changes.groupBy(*spec.key)
        .agg(state.alias("state"))
        .select(*spec.key, "state.*")
    )
