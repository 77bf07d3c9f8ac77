"""Compare grid-based spatial searches with all-pairs SQL on dense clusters and edge-case locations."""

import random
from datetime import timedelta

import pytest

from streetgauge.jobs import spatial
from streetgauge.jobs.sql import load_statement
from tests.support import assert_same_rows, utc_timestamp, run_sql, values, write_export

# About a kilometre, in degrees of latitude.
DEGREES_PER_KM = 0.008983


@pytest.fixture(scope="module")
def crowds(spark, tmp_path_factory):
    """Export dense sensor clusters about 1 km apart, plus co-located, sparse, antimeridian and polar sensors."""
    rng = random.Random(3)

    def random_coordinates(count, longitude, latitude, width, height=None):
        return [
            (
                round((longitude + rng.uniform(0, width) + 180) % 360 - 180, 6),
                round(latitude + rng.uniform(0, height or width), 6),
            )
            for _ in range(count)
        ]

    coordinates = [
        point
        for offset_km in (0, 1.01, 2.04, 3.03)
        for point in random_coordinates(
            70, 10, offset_km * DEGREES_PER_KM, 0.02 * DEGREES_PER_KM
        )
    ]
    coordinates += [(10.02, 0.0)] * 30 + random_coordinates(
        150, 9.9, -0.1, 22 * DEGREES_PER_KM
    )
    coordinates += random_coordinates(
        40, 179.98, 40, 4 * DEGREES_PER_KM
    ) + random_coordinates(30, 0, 89.98, 360, 0.0199)
    sensors = [
        {"longitude": lon, "latitude": lat, "sensor_type_id": rng.randint(1, 2)}
        for lon, lat in coordinates
    ]

    def random_sensor_and_time():
        return rng.randint(1, len(sensors) + 2), utc_timestamp("00:00") + timedelta(
            minutes=10 * rng.choice([0, 1, 2, 3, 6, 10, 14])
        )

    readings = [
        {"sensor_id": sensor_id, "reading_at": time, "is_anomaly": True}
        for sensor_id, time in (random_sensor_and_time() for _ in range(900))
    ]
    alerts = [
        {"sensor_id": sensor_id, "alert_raised_at": time}
        for sensor_id, time in (random_sensor_and_time() for _ in range(700))
    ]
    return write_export(
        tmp_path_factory.mktemp("crowds"),
        sensor=sensors,
        sensor_reading=readings,
        alert=alerts,
    )


@pytest.mark.parametrize(
    "job",
    [
        spatial.nearest_sensors,
        spatial.sensor_zones,
        spatial.alert_incidents,
        spatial.anomaly_corroboration,
    ],
)
def test_spatial_job_matches_all_pairs_sql(spark, crowds, as_if_large, job):
    assert_same_rows(job(spark, crowds), run_sql(crowds, load_statement(job.__name__)))


def test_equivalent_coordinates_have_zero_distance(spark, export):
    sensors = [
        {"longitude": lon, "latitude": lat}
        for lon, lat in [(180, 5), (-180, 5), (10, 90), (-70, 90)]
    ]
    nearest_df = spatial.nearest_sensors(spark, export(sensor=sensors))
    assert values(nearest_df, "neighbour_id", "distance_km", by="sensor_id") == [
        (2, 0),
        (1, 0),
        (4, 0),
        (3, 0),
    ]
