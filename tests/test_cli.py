"""End-to-end CLI tests, from creating a warehouse to saving a report."""

import pytest

from streetgauge import cli
from tests.support import utc_timestamp, make_hourly_readings, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_jobs_run_on_new_warehouse_with_typed_options(spark, export, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "init",
            warehouse_dir,
            "--export",
            export(sensor_reading=make_hourly_readings(10, 20, 30)),
        ]
    )
    later_hours_args = ["--hour", "2024-01-30T04:30+02:00", "--later-hours"]
    cli.main(
        [
            "refresh_hourly_snapshot",
            warehouse_dir,
            *later_hours_args,
            "--as-of",
            "2024-01-31",
        ]
    )
    assert "30.0000" in capsys.readouterr().out

    cli.main(
        [
            "refresh_hourly_snapshot",
            warehouse_dir,
            "--hour",
            "2024-01-30T03:00",
            "--as-of",
            "2024-02-02",
            "--save",
            output_dir,
        ]
    )
    assert values(
        spark.read.parquet(output_dir), "computed_at", by="snapshot_hour"
    ) == [utc_timestamp("2024-01-31"), utc_timestamp("2024-02-02")]
    cli.main(["superseded", warehouse_dir])
    assert capsys.readouterr().out.splitlines()[0].endswith("day=2024-01-30")


def test_none_option_value_disables_filter(export, capsys):
    export_dir = export(
        sensor=[{"sensor_type_id": 3}], sensor_reading=make_hourly_readings(77)
    )
    cli.main(["readings_page", export_dir, "--type-code", "none", "--page", "1"])
    assert "77.0000" in capsys.readouterr().out
