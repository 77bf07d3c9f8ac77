"""Check means, standard deviations and date arithmetic against exact Python implementations."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from streetgauge.functions import clock, moments
from streetgauge.functions.decimals import MAX_MEASUREMENT, mean, percent
from streetgauge.sources.schemas import READING
from tests.brute_force import mean_and_std
from tests.support import utc_timestamp, make_df, values


def sample_groups() -> list[list[Decimal]]:
    rng = random.Random(1)
    quantum = Decimal("0.0001")
    groups = [
        [MAX_MEASUREMENT] * 300,
        [MAX_MEASUREMENT - quantum * (i % 3) for i in range(300)],
        [-MAX_MEASUREMENT, -MAX_MEASUREMENT + quantum],
        [quantum, Decimal(0)],
        [-quantum, Decimal(0)],
    ]
    for _ in range(400):
        centre, spread = rng.randrange(10 ** rng.randrange(18)), 10 ** rng.randrange(13)
        groups.append(
            [
                (centre + rng.randint(-spread, spread)) * quantum
                for _ in range(rng.randint(1, 30))
            ]
        )
        # Three equal values and one offset by an odd multiple of quantum put the standard deviation on a rounding tie.
        groups.append(
            [centre * quantum] * 3
            + [(centre + 2 * rng.randrange(spread) + 1) * quantum]
        )
    return groups


def summarise_groups(spark, groups):
    rows = [
        {"sensor_id": sensor_id, "reading_value": value}
        for sensor_id, group in enumerate(groups)
        for value in group
    ]
    readings_df = make_df(spark, READING, rows).withColumn(
        "units", moments.to_fixed_point("reading_value")
    )
    summary_df = moments.with_mean_and_std(
        readings_df.groupBy("sensor_id").agg(*moments.sum_aggregates("units")),
        "n",
        "mean",
        "std",
    )
    return values(summary_df, "mean", "std", by="sensor_id")


def test_mean_and_std_are_exact_at_every_magnitude(spark):
    groups = sample_groups()
    assert summarise_groups(spark, groups) == [mean_and_std(group) for group in groups]


def test_maximum_value_range_does_not_overflow(spark):
    group = [MAX_MEASUREMENT, -MAX_MEASUREMENT] * 200 + [Decimal(1)]
    [(actual_mean, actual_std)], (expected_mean, expected_std) = summarise_groups(
        spark, [group]
    ), mean_and_std(group)
    assert actual_mean == expected_mean
    assert float(actual_std) == pytest.approx(float(expected_std), rel=1e-15)


@pytest.mark.parametrize("places", [0, 1, 4, 6])
def test_mean_rounds_half_away_from_zero_without_double_rounding(spark, places):
    rng = random.Random(places)
    cases = [
        (Decimal(total), count)
        for total in ("1", "-1", "0.0001", "-0.0001", "0.1")
        for count in (2, 200, 201)
    ]
    for _ in range(500):
        count, limit = rng.randint(1, 10**4), 10 ** rng.randrange(18)
        cases.append(
            (Decimal(rng.randint(-limit * count, limit * count)).scaleb(-4), count)
        )

    def compute_expected_mean(total, count):
        scaled = Fraction(total) / count * 10**places
        return Decimal(
            int(math.copysign(1, scaled)) * math.floor(abs(scaled) + Fraction(1, 2))
        ).scaleb(-places)

    totals, counts = zip(*cases, strict=True)
    input_df = spark.createDataFrame(
        pa.table({"total": pa.array(totals, pa.decimal128(38, 4)), "count": counts})
    )
    result_df = input_df.select(mean(col("total"), col("count"), places).alias("mean"))
    assert values(result_df, "mean") == [compute_expected_mean(*case) for case in cases]


def test_mean_and_percent_are_null_for_zero_denominator(spark):
    zero = lit(0)
    row = (
        spark.range(1)
        .select(
            mean(zero, zero, 4), percent(zero, zero, 2), percent(lit(1), lit(800), 2)
        )
        .first()
    )
    assert tuple(row) == (None, None, Decimal("0.13"))


def test_date_functions_use_utc_before_and_after_epoch(spark):
    readings_df = make_df(
        spark,
        READING,
        [
            {"reading_at": utc_timestamp("1969-12-31 23:59:59.999999")},
            {"reading_at": utc_timestamp("2024-01-28")},
        ],
    )
    date_parts_df = readings_df.withColumns(
        {
            "date": clock.utc_date("reading_at"),
            "hour": clock.hour_of_day("reading_at"),
            "start": clock.hour_start("reading_at"),
            "weekday": clock.weekday_name(clock.weekday_number("reading_at")),
        }
    )
    assert values(date_parts_df, "date", "hour", "start", "weekday") == [
        (date(1969, 12, 31), 23, utc_timestamp("1969-12-31 23:00"), "Wednesday"),
        (date(2024, 1, 28), 0, utc_timestamp("2024-01-28"), "Sunday"),
    ]
