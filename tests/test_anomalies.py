"""Tests for three-sigma anomaly detection and the resulting alerts."""

from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streetgauge.functions.clock import from_micros
from streetgauge.operators.anomalies import (
    ReadingBounds,
    get_baseline_days,
    flag_anomalies,
    build_anomaly_alerts,
)
from streetgauge.sources.schemas import ALERT_TYPE, READING
from tests import brute_force
from tests.support import utc_timestamp, make_df, make_hourly_readings, values


def score_last_readings(spark, *histories):
    """Score each history as a separate sensor and return its last reading, which is timestamped 23:00."""
    rows = []
    for sensor_id, (*baseline_values, last_value) in enumerate(histories):
        rows += make_hourly_readings(
            *baseline_values, sensor_id=sensor_id
        ) + make_hourly_readings(last_value, start_hour=23, sensor_id=sensor_id)
    flagged_df = flag_anomalies(make_df(spark, READING, rows))
    return flagged_df.filter(flagged_df.reading_at == utc_timestamp("23:00"))


def test_anomaly_threshold_is_exclusive_and_requires_nonzero_std(spark):
    histories = [
        (10, 12, 14, 18),
        (10, 12, 14, 18.0001),
        (10, 12, 14, 5.9999),
        (1000,),
        (1, 1000),
        (1, 1, 1, 1000),
    ]
    assert values(
        score_last_readings(spark, *histories),
        "baseline_avg",
        "baseline_std",
        "is_anomaly",
        by="sensor_id",
    ) == [
        (12, 2, False),
        (12, 2, True),
        (12, 2, True),
        (None, None, False),
        (1, None, False),
        (1, 0, False),
    ]


def test_baseline_window_covers_24_hours_and_excludes_current_timestamp(spark):
    times = [
        "2024-01-29 11:59:59.999999",
        "2024-01-29 12:00",
        "11:59:59.999999",
        "12:00",
        "12:01",
    ]
    history_df = make_df(
        spark, READING, [{"reading_at": utc_timestamp(time)} for time in times]
    )
    assert values(
        flag_anomalies(make_df(spark, READING, [{}, {}]), history_df), "baseline_count"
    ) == [2, 2]


def test_reading_bounds_yield_same_baseline_days_as_readings(spark):
    times = [
        utc_timestamp(time)
        for time in ("1969-12-31 23:30", "00:00", "05:00", "05:00", "23:59:59.999999")
    ]
    rows = [
        {"reading_id": 1, "sensor_id": sensor_id, "reading_at": time}
        for sensor_id in (1, None)
        for time in times
    ]
    readings_df = make_df(
        spark,
        READING,
        [*rows, {"reading_at": None}, {"sensor_id": 2, "reading_at": None}],
    )
    bounds = ReadingBounds.of(readings_df)

    assert (from_micros(bounds.first), from_micros(bounds.last)) == (
        times[0],
        times[-1],
    )
    assert set(values(bounds.sensor_days, "sensor_id")) == {1, 2, None}
    for lookback in (timedelta(hours=hours) for hours in (1, 24, 30)):
        expected = set(
            values(get_baseline_days(readings_df, lookback), "sensor_id", "day")
        )
        assert (
            set(
                values(
                    get_baseline_days(bounds.sensor_days, lookback), "sensor_id", "day"
                )
            )
            == expected
        )
    assert flag_anomalies(READING.empty(spark), readings_df).isEmpty()


def test_alerts_record_upper_threshold_or_override(spark):
    flagged_df = score_last_readings(
        spark, (10, 12, 14, 18), (10, 12, 14, 19), (10, 12, 14, 5)
    )
    alert_types_df = make_df(
        spark,
        ALERT_TYPE,
        [{"type_name": "OTHER"}, {"type_name": "anomaly_detected "}, {}],
    )

    def collect_alerts(*args):
        return values(
            build_anomaly_alerts(flagged_df, *args),
            "alert_type_id",
            "trigger_value",
            "threshold_value",
            by="sensor_id",
        )

    assert collect_alerts(alert_types_df) == [(2, 19, 18), (2, 5, 18)]
    assert collect_alerts(alert_types_df, Decimal(99)) == [(2, 19, 99), (2, 5, 99)]
    assert collect_alerts(alert_types_df.limit(1)) == []


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 1, 2]),
            st.integers(0, 12),
            st.integers(-3, 3) | st.integers(-(10**13), 10**13),
        ),
        min_size=60,
        max_size=150,
    )
)
def test_scoring_matches_brute_force(spark, as_if_large, samples):
    rows = [
        {
            "sensor_id": sensor_id,
            "reading_at": utc_timestamp("00:00") + timedelta(hours=6 * step),
            "reading_value": Decimal(unscaled_value).scaleb(-4),
        }
        for sensor_id, step, unscaled_value in samples
    ]
    expected = []
    for row in rows:
        baseline = [
            other["reading_value"]
            for other in rows
            if other["sensor_id"] == row["sensor_id"]
            and timedelta(0)
            < row["reading_at"] - other["reading_at"]
            <= timedelta(hours=24)
        ]
        expected.append(
            (
                *brute_force.mean_and_std(baseline),
                brute_force.is_outlier(row["reading_value"], baseline),
            )
        )
    flagged_df = flag_anomalies(make_df(spark, READING, rows))
    assert (
        values(
            flagged_df, "baseline_avg", "baseline_std", "is_anomaly", by="reading_id"
        )
        == expected
    )
