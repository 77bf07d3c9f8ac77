"""Means and percentages in decimal arithmetic, rounded once (half away from zero).

Spark's decimal ``avg`` is already rounded, so rounding it again can change the last digit. Tracking a sum
and a count avoids double rounding and keeps partial aggregates mergeable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, nullif, try_divide

MEASUREMENT_TYPE = "decimal(18,4)"
MAX_MEASUREMENT = Decimal("99999999999999.9999")


def mean(total: Column, count: Column, scale: int) -> Column:
    """Return ``total / count`` rounded to ``scale`` decimal places (at most 6), or null if ``count`` is zero."""
    result_type = f"decimal({18 if scale <= 4 else 24},{scale})"
    total = total.cast("decimal(30,6)")
    # Decimal division is slow, so use it only as a fallback for totals too large for integer division.
    doubled_total = (total * 2_000_000).try_cast("long")
    doubled_mean = call_function(
        "div", doubled_total, nullif(count.cast("long") * 10 ** (6 - scale), lit(0))
    )
    rounded_mean = F.round(
        doubled_mean.cast("decimal(19,0)")
        * expr(f"{Decimal(5).scaleb(-scale - 1):f}BD"),
        scale,
    )
    return coalesce(
        rounded_mean.cast(result_type), try_divide(total, count).cast(result_type)
    )


def percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``100 * numerator / denominator`` for two counts, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("decimal(19,0)") * 100, denominator).cast(
        f"decimal({3 + scale},{scale})"
    )
