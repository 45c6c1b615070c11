"""Tests for the dashboard refresh and export jobs."""

from datetime import date
from pathlib import Path

import pytest

from footfall import schemas
from footfall.errors import OutputConflictError, TotalsMismatchError
from footfall.jobs import dashboard, exports
from footfall.sources import datasets as sources
from tests.compare import rows

FEBRUARY = date(2025, 2, 1), date(2025, 2, 28)


def test_join_fan_out_fails_refresh_and_preserves_dashboard(
    spark, datasets, site, monkeypatch
):
    star = sources.star(spark, datasets["awkward"])
    published = rows(dashboard.refresh_dashboard(star, *FEBRUARY, site.output))
    assert len(list(Path(site.output).glob("chart=*"))) == 7
    monkeypatch.setattr(
        "footfall.reports.traffic.unique_sessions", lambda sessions, *_: sessions
    )
    with pytest.raises(TotalsMismatchError):
        dashboard.refresh_dashboard(star, *FEBRUARY, site.output)
    assert rows(dashboard.read_dashboard(spark, site.output)) == published


def test_refresh_removes_stale_charts(spark, datasets, site):
    star = sources.star(spark, datasets["awkward"])
    dashboard.refresh_dashboard(star, *FEBRUARY, site.output)
    no_traffic_date = date(2020, 1, 1)
    assert rows(
        dashboard.refresh_dashboard(star, no_traffic_date, no_traffic_date, site.output)
    ) == [("total", None, 0)]


def test_export_refuses_to_overwrite_directory_with_unrelated_files(
    spark, datasets, site
):
    site.add_file("precious.jsonl", "{}")
    with pytest.raises(OutputConflictError):
        exports.export_user_sample(sources.lake(spark, datasets["awkward"]), site.raw)
    assert Path(site.raw, "precious.jsonl").exists()


def test_shared_sessions_export_excludes_salt_and_raw_values(spark, datasets, site):
    # Dummy salt used only in this test.
    salt = "not-a-real-secret"
    exports.export_shared_sessions(
        sources.star(spark, datasets["awkward"]).sessions, salt, site.output
    )
    exported = spark.read.parquet(site.output)
    assert exported.columns == [
        "session_token",
        "user_token",
        "device_type",
        "lat_cell",
        "lng_cell",
    ]
    assert all(
        salt.encode() not in path.read_bytes() for path in Path(site.output).iterdir()
    )


def test_user_sample_keeps_all_visits_per_user_and_grows_with_rate(
    spark, datasets, site
):
    visits = sources.lake(spark, datasets["sf0.1"])
    population = set(rows(visits.dropna(subset="user_id").groupBy("user_id").count()))

    def sample_users(rate: float, salt: str = "one") -> set:
        sample = exports.export_user_sample(visits, site.output, rate, salt)
        assert sample.schema == schemas.VISIT
        return set(rows(sample.groupBy("user_id").count()))

    ten_percent_sample = sample_users(0.1)
    assert (
        abs(len(ten_percent_sample) - len(population) / 10)
        <= 1.5 * len(population) ** 0.5
    )
    assert (
        sample_users(0)
        < ten_percent_sample
        < sample_users(0.5)
        < sample_users(1)
        == population
    )
    assert ten_percent_sample != sample_users(0.1, "two")
