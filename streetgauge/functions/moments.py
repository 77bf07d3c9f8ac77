"""Mean and sample standard deviation of measurements, computed from exact fixed-point sums.

Measurements are scaled by 10,000, so their count, sum and sum of squares are integers. These aggregates can
be merged across tasks, or subtracted as a window slides, without accumulating rounding error. Identical
values give a standard deviation of exactly zero, which the three-sigma rule depends on.

A square can have 36 digits and Spark's maximum decimal precision is 38, so squares are summed as low and
high parts, split at ``10**26``. The high part is zero unless a measurement exceeds a billion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from streetgauge.functions.fence import with_pushdown_barrier

SUM_COLUMNS = ("_n", "_total", "_squares_low", "_squares_high")

_SPLIT = f"{10**26}BD"
_SQRT_SPLIT = 10**13
_SQRT_LONG_LIMIT = 3 * 10**9


def to_fixed_point(measurement: str) -> Column:
    """Convert a measurement to a fixed-point integer scaled by 10,000."""
    return F.expr(f"CAST({measurement} * 10000 AS BIGINT)")


def from_fixed_point(scaled_value: Column, digits: int = 18) -> Column:
    """Convert a fixed-point integer back to a decimal. Inverse of ``to_fixed_point``."""
    return (scaled_value.cast("decimal(19,0)") * F.expr("0.0001BD")).cast(
        f"decimal({digits},4)"
    )


def sum_terms(scaled_value: str, sign: str = "1L") -> dict[str, Column]:
    """Return one row's contribution to each sum. A sign of -1 retracts the measurement."""
    signed_value = f"({sign} * {scaled_value})"
    terms = (
        sign,
        _cast_to_decimal(signed_value),
        *_product_parts(signed_value, scaled_value),
    )
    return {name: F.expr(term) for name, term in zip(SUM_COLUMNS, terms, strict=True)}


def sum_aggregates(scaled_value: str, weight: str | None = None) -> list[Column]:
    """Build the ``agg`` expressions required by ``with_mean_and_std``, with an optional frequency ``weight`` column."""
    return [
        F.sum(term * col(weight) if weight else term).alias(name)
        for name, term in sum_terms(scaled_value).items()
    ]


def with_mean_and_std(
    sums_df: DataFrame, count_col: str, mean_col: str, std_col: str
) -> DataFrame:
    """Replace the sum columns with a count, mean and sample standard deviation.

    The mean and standard deviation are rounded to 4 decimal places, half away from zero. The mean is null
    with no values, and the standard deviation is null with fewer than two. Both are exact, except that
    extremely large standard deviations are accurate to only 15 significant digits.
    """
    temp_exprs = {
        "_mean": _rounded_mean(),
        "_spread": _variance_numerator(),
        "_root": _sample_stddev(),
    }
    for name, expr in temp_exprs.items():
        sums_df = sums_df.withColumn(name, F.expr(expr))
    stat_columns = {
        count_col: coalesce("_n", lit(0)),
        mean_col: from_fixed_point(col("_mean")),
        std_col: from_fixed_point(F.expr(_rounded_stddev()), digits=20),
    }
    return with_pushdown_barrier(sums_df, **stat_columns).drop(
        *SUM_COLUMNS, *temp_exprs
    )


def is_outlier(value: str, mean: str, std: str, sigma: float) -> Column:
    """Return true if the value is more than ``sigma`` standard deviations from the mean.

    Always false when the standard deviation is zero or null.
    """
    return F.expr(
        f"coalesce({std} > 0 AND abs({value} - {mean}) > {sigma}BD * {std}, false)"
    )


def upper_limit(mean: str, std: str, sigma: float) -> Column:
    """Return the upper outlier threshold: the largest value that ``is_outlier`` does not flag."""
    return F.expr(f"CAST({mean} + {sigma}BD * {std} AS DECIMAL(20,4))")


def _cast_to_decimal(int_expr: str) -> str:
    return f"CAST({int_expr} AS DECIMAL(19,0))"


def _product_parts(left: str, right: str) -> tuple[str, str]:
    """Build SQL for the low and high parts of the product of two integers of equal magnitude."""
    product = f"{_cast_to_decimal(left)} * {_cast_to_decimal(right)}"
    low = f"""CASE WHEN abs({right}) < {_SQRT_LONG_LIMIT} THEN CAST({left} * {right} AS DECIMAL(28,0))
                   ELSE CAST({product} % {_SPLIT} AS DECIMAL(28,0)) END"""
    return low, f"IF(abs({right}) < {_SQRT_SPLIT}, 0L, {product} div {_SPLIT})"


def _rounded_mean() -> str:
    """Build SQL for the rounded mean, trying the much faster BIGINT division before falling back to decimals."""
    template = "try_add({0}, IF(_total < 0, -_n, _n) div 2) div nullif(_n, 0)"
    return f"coalesce({template.format('TRY_CAST(_total AS BIGINT)')}, {template.format('_total')})"


def _centered_sums() -> tuple[str, str, str]:
    """Build SQL for the sum and the low and high sums of squares of ``value - _mean``.

    Subtracting the mean cancels the leading digits of the sums.
    """
    mean_sq_low, mean_sq_high = _product_parts("_mean", "_mean")
    total = f"(_total - _n * {_cast_to_decimal('_mean')})"
    low = f"(_squares_low - _n * {mean_sq_low} - 2 * _mean * {total})"
    high = (
        f"({_cast_to_decimal('_squares_high')} - _n * {_cast_to_decimal(mean_sq_high)})"
    )
    return total, low, high


def _variance_numerator() -> str:
    """Build SQL for the exact value of ``n * (n - 1) * variance``, which is null if it overflows 38 digits."""
    template = (
        "try_subtract(try_multiply(_n, {squares}), try_multiply({total}, {total}))"
    )
    total, low, high = _centered_sums()
    direct_expr = template.format(total="_total", squares="_squares_low")
    centered_expr = template.format(
        total=total, squares=f"try_add(try_multiply({high}, {_SPLIT}), {low})"
    )
    return f"coalesce(IF(_squares_high = 0, {direct_expr}, NULL), {centered_expr})"


def _sample_stddev() -> str:
    _, low, high = _centered_sums()
    approx_numerator = f"_n * (double({high}) * double({_SPLIT}) + double({low}))"
    return f"IF(_n > 1, sqrt(coalesce(double(_spread), {approx_numerator}) / _n / (_n - 1)), NULL)"


def _rounded_stddev() -> str:
    """Build SQL for the rounded standard deviation.

    Double precision cannot determine the rounding direction near a midpoint, so exact squares are compared there.
    """
    fraction = "_root - floor(_root)"
    twice_midpoint = _cast_to_decimal("2 * floor(_root) + 1")
    threshold = f"try_multiply(try_multiply({twice_midpoint}, {twice_midpoint}), {_cast_to_decimal('_n')} * (_n - 1))"
    exact_round_up = f"IF(abs({fraction} - 0.5D) < _root * 1e-15, try_multiply(_spread, 4) >= {threshold}, NULL)"
    return f"floor(_root) + int(coalesce({exact_round_up}, {fraction} >= 0.5D))"
