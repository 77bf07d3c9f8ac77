"""Model tests: exact models are checked against brute-force references, the rest on held-out data."""

import random
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from streetgauge import examples
from streetgauge.jobs import models
from streetgauge.jobs.sql import load_statement
from streetgauge.models import baselines, classifiers, regression
from streetgauge.sources.schemas import ALERT, ALERT_TYPE, READING, SENSOR
from streetgauge.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import utc_timestamp, make_df, run_sql, values

CUTOFF = utc_timestamp("2024-01-24")


def test_sigma_clipping_matches_brute_force(spark):
    rng = random.Random(4)
    groups = [
        [Decimal(rng.randint(-9999, 9999)).scaleb(-4) for _ in range(200)]
        + [Decimal(20) ** n for n in range(1, 5)],
        [Decimal(5)] * 40 + [Decimal(-999)] * 2,
        [Decimal("99999999999999.9999"), Decimal("99999999999999.9998")] * 9
        + [Decimal(0)],
        [Decimal(-7)],
    ]
    rows = [
        {"sensor_id": sensor, "reading_value": value}
        for sensor, group in enumerate(groups)
        for value in group
    ]
    clipped = baselines.clipped_baselines(make_df(spark, READING, rows))
    assert values(clipped, *clipped.columns[1:], by="sensor_id") == [
        brute_force.sigma_clip_stats(group) for group in groups
    ]


@pytest.mark.parametrize("city_of_drifter", [1, 2], ids=["among_neighbours", "alone"])
def test_distinguishes_drift_from_shared_peer_trend(spark, export, city_of_drifter):
    rng = random.Random(5)
    readings = [
        {
            "sensor_id": sensor,
            "reading_at": utc_timestamp("2024-01-01") + timedelta(hours=hour),
            "reading_value": round(
                10 * sensor
                + hour % 24
                + rng.gauss(0, 1)
                + hour / 24 * (0.2 if sensor == 3 else 0.04),
                4,
            ),
        }
        for sensor in range(1, 7)
        for hour in range(0, 28 * 24, 2)
    ]
    sensors = [{}, {}, {"city_id": city_of_drifter}, {}, {}, {}]
    drift = models.sensor_drift_detection(
        spark, export(sensor=sensors, sensor_reading=readings)
    )
    assert values(drift, "is_drifting", by="sensor_id") == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert values(drift.where("is_drifting"), "drift_per_day") == [
        pytest.approx(0.16, abs=0.03)
    ]


def test_drift_detection_reports_skip_reasons(spark, export):
    def make_history(sensor: int, days: int, value_fn) -> list[dict]:
        start = utc_timestamp("2024-01-01")
        hours = range(0, days * 24, 6)
        return [
            {
                "sensor_id": sensor,
                "reading_at": start + timedelta(hours=hour),
                "reading_value": value_fn(hour),
            }
            for hour in hours
        ]

    readings = (
        make_history(2, 3, lambda hour: hour % 7)
        + make_history(3, 12, lambda _: 0.1)
        + make_history(4, 12, lambda h: h % 7)
    )
    data_dir = export(sensor=[{}] * 4, sensor_reading=[*readings, {"is_anomaly": True}])
    drift = models.sensor_drift_detection(spark, data_dir)
    reasons = ["no_readings", "too_few_days", "no_scatter", "too_few_peers"]
    assert values(drift, "is_drifting", "not_judged", by="sensor_id") == [
        (None, reason) for reason in reasons
    ]
    lenient_drift = models.sensor_drift_detection(spark, data_dir, min_days=3)
    assert values(lenient_drift.where("sensor_id = 2"), "not_judged") == [
        "too_few_peers"
    ]


def test_anomaly_classifier_auc_on_held_out_data(spark, sample_data):
    scored = values(
        examples.anomaly_classifier(spark, str(sample_data / "sf0.01")),
        "anomaly_score",
        "is_anomaly",
    )
    assert all(0 <= score <= 1 for score, _ in scored)
    assert brute_force.area_under_curve(scored) > 0.9


def test_injected_spikes_score_above_normal_readings_at_any_scale(spark, export):
    rng = random.Random(8)
    # Sensor 9 is unknown and has no training history. Every reading is duplicated.
    first_hour = {1: 0, 2: 0, 9: 110}
    readings = []
    for sensor, level in {1: 0.5, 2: -40, 9: 10**9}.items():
        for hour in range(first_hour[sensor], 200):
            is_spike = hour % 17 == 16
            reading = {
                "sensor_id": sensor,
                "reading_at": CUTOFF + timedelta(hours=hour - 100),
                "reading_value": round(
                    level * (3 if is_spike else rng.uniform(0.95, 1.05)), 4
                ),
                "is_anomaly": is_spike,
            }
            readings += [reading, reading]
    scored = values(
        examples.anomaly_classifier(spark, export(sensor_reading=readings)),
        "anomaly_score",
        "is_anomaly",
    )
    assert len(scored) == 2 * (100 + 100 + 90)
    assert brute_force.area_under_curve(scored) > 0.99


def test_anomaly_scores_have_no_leakage_from_future_readings_or_held_out_labels(
    spark, awkward_export
):
    readings = Warehouse.open(spark, awkward_export).read(READING)
    altered = readings.where(col("reading_at") <= utc_timestamp("12:00")).withColumn(
        "is_anomaly", col("is_anomaly") != (col("reading_at") >= CUTOFF)
    )
    full_scores, partial_scores = (
        dict(
            values(
                classifiers.score_anomalies(df, CUTOFF), "reading_id", "anomaly_score"
            )
        )
        for df in (readings, altered)
    )
    assert (
        len(full_scores)
        == readings.where(col("reading_at") >= CUTOFF).count()
        > len(partial_scores)
        > 0
    )
    assert partial_scores == pytest.approx(
        {reading_id: full_scores[reading_id] for reading_id in partial_scores}, abs=1e-9
    )


def test_breach_model_auc_on_held_out_data(spark, sample_data):
    scored = values(
        examples.sla_breach_model(spark, str(sample_data / "sf0.1")),
        "breach_probability",
        "breached",
    )
    assert all(0 <= probability <= 1 for probability, _ in scored)
    assert (
        brute_force.area_under_curve([pair for pair in scored if pair[1] is not None])
        > 0.75
    )


def test_breach_model_learns_city_effect_and_scores_edge_cases(spark, export):
    alerts = []
    for i in range(200):
        raised_at = CUTOFF + timedelta(hours=i - 150)
        sensor = 1 + i % 2
        resolved_at = raised_at + timedelta(minutes=10 if sensor == 1 else 50)
        alerts.append(
            {
                "sensor_id": sensor,
                "alert_raised_at": raised_at,
                "alert_resolved_at": resolved_at,
                "is_resolved": True,
            }
        )
    edge_cases = [
        {"sensor_id": 9, "alert_type_id": 9},
        {"is_resolved": True},
        {"alert_resolved_at": utc_timestamp("13:00")},
    ]
    predictions = examples.sla_breach_model(
        spark, export(sensor=[{}, {"city_id": 2}], alert=alerts + edge_cases)
    )
    scored = values(predictions, "breach_probability", "breached", by="alert_id")
    assert brute_force.area_under_curve(scored[:50]) == 1
    assert [
        (0 < probability < 1, breached) for probability, breached in scored[50:]
    ] == [(True, None)] * 3


def test_breach_probabilities_have_no_label_leakage(spark, awkward_export):
    alerts, *dimensions = map(
        Warehouse.open(spark, awkward_export).read, (ALERT, ALERT_TYPE, SENSOR)
    )
    reopened = alerts.withColumn(
        "is_resolved", col("is_resolved") & (col("alert_raised_at") < CUTOFF)
    )
    original_scores, reopened_scores = (
        values(
            classifiers.predict_sla_breaches(df, *dimensions, CUTOFF),
            "breach_probability",
            by="alert_id",
        )
        for df in (alerts, reopened)
    )
    assert (
        len(original_scores) == alerts.where(col("alert_raised_at") >= CUTOFF).count()
    )
    assert original_scores == pytest.approx(reopened_scores, abs=1e-9)


def test_forecast_outperforms_flat_baseline_on_held_out_day(spark, sample_data):
    forecast = (
        examples.hourly_forecast(spark, str(sample_data / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    series_keys = [forecast.city_id, forecast.sensor_type_id]
    assert np.isfinite(forecast.forecast_value).all() and set(
        forecast.groupby(series_keys).size()
    ) == {24}
    forecast_mae, baseline_mae = (
        (forecast[name] - forecast.actual_value).abs().groupby(series_keys).mean()
        for name in ("forecast_value", "flat_value")
    )
    assert (forecast_mae / baseline_mae).median() < 0.8


def test_forecast_reproduces_daily_pattern_and_excludes_sparse_series(spark, export):
    def make_readings(date: str, hours, **overrides) -> list[dict]:
        return [
            {
                "reading_at": utc_timestamp(f"{date} {hour:02d}:30"),
                "reading_value": hour - 5,
                **overrides,
            }
            for hour in hours
        ]

    readings = (
        make_readings("2024-01-26", range(24)) * 2
        + make_readings("2024-01-29", range(24))
        + make_readings("2024-01-30", [3])
    )
    readings += make_readings("2024-01-29", [7], reading_value=999, is_anomaly=True)
    readings += make_readings("2024-01-29", range(11), sensor_id=2) + make_readings(
        "2024-01-29", range(24), sensor_id=9
    )
    forecast = examples.hourly_forecast(
        spark, export(sensor=[{}, {"city_id": 2}], sensor_reading=readings)
    )
    assert values(forecast, "forecast_value", by="forecast_hour") == pytest.approx(
        list(range(-5, 19))
    )
    assert values(forecast.dropna(), "forecast_hour", "actual_value", "flat_value") == [
        (utc_timestamp("03:00"), -2, 6.5)
    ]


@pytest.mark.parametrize(
    ("date", "hours"), [("2023-10-03", 24), ("2024-01-25", 2)], ids=["old", "thin"]
)
def test_old_or_sparse_day_contributes_to_forecast(spark, export, date, hours):
    # The previous day is constant at 0 and has no reading for hour 0. The other day averages 0 and peaks in that hour.
    readings = [
        {"reading_at": utc_timestamp(f"2024-01-29 {hour:02d}:00"), "reading_value": 0}
        for hour in range(12, 24)
    ]
    readings += [
        {
            "reading_at": utc_timestamp(f"{date} {hour:02d}:00"),
            "reading_value": {0: 50, 1: -50}.get(hour, 0),
        }
        for hour in range(hours)
    ]
    forecast = models.hourly_forecast(
        spark, export(sensor_reading=readings), day=utc_timestamp("00:00").date()
    )
    assert values(forecast, "forecast_value", by="forecast_hour")[:3] == pytest.approx(
        [50, -50, 0]
    )


def test_forecast_has_no_leakage_from_target_day(spark, sample_data):
    readings, sensors = map(
        Warehouse.open(spark, str(sample_data / "sf0.001")).read, (READING, SENSOR)
    )
    with_target_day, without_target_day = (
        sorted(
            values(
                regression.hourly_forecast(df, sensors, utc_timestamp("00:00").date()),
                "forecast_value",
            )
        )
        for df in (readings, readings.where(col("reading_at") < utc_timestamp("00:00")))
    )
    assert with_target_day == pytest.approx(without_target_day) != []


def test_profile_clusters_are_compact_and_report_centroid_distance(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    reference = run_sql(data_dir, load_statement("hourly_levels"))
    levels = np.array(reference["levels"].to_pylist())
    profiles = (levels - levels.mean(axis=1, keepdims=True)) / levels.std(
        axis=1, keepdims=True
    )
    actual = (
        models.daily_profile_clusters(spark, str(data_dir))
        .orderBy("sensor_id")
        .toArrow()
        .to_pandas()
    )
    assert actual.sensor_id.tolist() == reference["sensor_id"].to_pylist()

    centroids = np.array(
        [profiles[actual.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual.centre_distance.tolist() == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.98
    assert (actual.centre_distance**2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_sensors_by_peak_hour_regardless_of_scale(spark, export):
    rng = random.Random(9)
    readings = [
        {
            "sensor_id": sensor,
            "reading_at": utc_timestamp(f"{hour:02d}:00"),
            "reading_value": round(
                (sensor + 1) ** 3 * (10 * (hour == sensor % 4) + rng.random()) - 50, 4
            ),
        }
        for sensor in range(21)
        for hour in range(24 if sensor < 20 else 23)
    ]
    clusters = values(
        models.daily_profile_clusters(spark, export(sensor_reading=readings)),
        "cluster_id",
        by="sensor_id",
    )
    assert sorted(clusters[:4]) == [0, 1, 2, 3]
    assert clusters == clusters[:4] * 5


def make_air_quality_event(channels, value, is_anomaly=False) -> dict:
    raw = list(zip(regression.AIR_CHANNELS, channels, strict=True))
    return {
        "metadata": {"type": "AIR_QUALITY"},
        "raw": raw,
        "event_value": value,
        "is_anomaly": is_anomaly,
    }


def test_air_index_regression_matches_least_squares_on_valid_rows(spark, export):
    rng = np.random.default_rng(6)
    channels = rng.uniform(0, 80, (43, 3))
    air_index = channels @ [1.5, 0.3, -0.2] + rng.normal(10, 3, 43)
    events = [
        make_air_quality_event(row, value)
        for row, value in zip(channels[:40], air_index[:40], strict=True)
    ]
    events += [
        make_air_quality_event(channels[40], None),
        make_air_quality_event(channels[41], 9e9, True),
        make_air_quality_event(channels[42], 9e9, None),
    ]
    events += [
        make_air_quality_event([1, 2, invalid], 9e9)
        for invalid in (None, float("nan"), float("inf"))
    ]

    design_matrix = np.column_stack([np.ones(43), channels])
    expected = design_matrix @ np.linalg.lstsq(design_matrix[:40], air_index[:40])[0]
    actual = models.air_index_regression(spark, export(sensor_events=events))
    assert values(actual, "estimated_value", by="event_id") == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    "third", [lambda a, b: a + 2 * b, lambda a, b: 0.1], ids=["collinear", "constant"]
)
def test_air_index_estimate_is_null_when_rank_deficient(spark, export, third):
    events = [
        make_air_quality_event([a / 10, a * a % 7, third(a / 10, a * a % 7)], a)
        for a in range(9)
    ]
    assert (
        values(
            models.air_index_regression(spark, export(sensor_events=events)),
            "estimated_value",
        )
        == [None] * 9
    )


def test_models_handle_empty_training_data(spark, export):
    data_dir = export(sensor_reading=[{}], alert=[{"sensor_id": 9, "alert_type_id": 9}])
    assert values(examples.anomaly_classifier(spark, data_dir), "anomaly_score") == [
        0.5
    ]
    assert values(examples.sla_breach_model(spark, data_dir), "breach_probability") == [
        0.5
    ]
    assert models.clipped_baselines(spark, export()).count() == 0
    for job in (
        models.daily_profile_clusters,
        examples.hourly_forecast,
        models.air_index_regression,
    ):
        assert job(spark, data_dir).count() == 0


def test_single_profile_forms_singleton_cluster(spark, export):
    rising_readings = [
        {"reading_at": utc_timestamp(f"{hour:02d}:00"), "reading_value": hour}
        for hour in range(24)
    ]
    constant_readings = [
        {
            "sensor_id": 2,
            "reading_at": utc_timestamp(f"{hour % 24:02d}:00"),
            "reading_value": 0.1,
        }
        for hour in range(60)
    ]
    clusters = models.daily_profile_clusters(
        spark, export(sensor_reading=rising_readings + constant_readings)
    )
    assert values(clusters, "sensor_id", "cluster_id", "centre_distance") == [(1, 0, 0)]
