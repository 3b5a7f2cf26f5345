"""Archived months: what later runs add, what the aggregate counts, and what a stop leaves; made-up readings."""

import pytest

from airstack.plans.archive import archive_months
from airstack.plans.pipeline import refresh_daily_agg, run_pipeline, stale_months
from airstack.plans.withdrawal import withdraw_load
from tests.test_recovery import land, reading, stop_at, wh

__all__ = ["wh"]


@pytest.fixture
def loaded(wh):
    land(wh, "a", reading("2024-01-05"), reading("2024-01-06"), reading("2024-02-05"))
    run_pipeline(wh, "p", refresh=True)
    return wh


def days(wh, table):
    return sorted(r["date_id"].isoformat() for r in wh.read(table).collect())


def samples(wh):
    return {r["date_id"].isoformat(): r["samples"] for r in wh.read("mv_daily_agg").collect()}


def test_late_readings_and_reruns(loaded):
    february = loaded.month_versions("fact_measurement")[202402]
    before = sorted(map(repr, loaded.read("fact_measurement", [202401]).collect()))
    assert archive_months(loaded, 202402) == {202401: 2}
    assert sorted(map(repr, loaded.read("fact_archive").collect())) == before
    assert loaded.month_versions("fact_measurement")[202402] == february and stale_months(loaded) == []
    land(loaded, "b", reading("2024-01-05"), reading("2024-01-07"))
    for added in (1, 0):
        assert run_pipeline(loaded, "p", refresh=True).star_added["fact_measurement"] == added
        assert days(loaded, "fact_measurement") == ["2024-01-07", "2024-02-05"]
        assert samples(loaded) == {"2024-01-05": 1, "2024-01-06": 1, "2024-01-07": 1, "2024-02-05": 1}
    assert archive_months(loaded, 202402) == {202401: 1} and archive_months(loaded, 202402) == {}
    assert days(loaded, "fact_archive") == ["2024-01-05", "2024-01-06", "2024-01-07"]
    assert loaded.read("run_events").where("task_name = 'archive_months' and status = 'ok'").count() == 3


@pytest.mark.parametrize("stage", ["fact_archive", "fact_measurement"])
def test_stopped_and_repeated(loaded, stage):
    expected = samples(loaded)
    with pytest.raises(RuntimeError):
        archive_months(loaded, 202402, after_write=stop_at(stage))
    refresh_daily_agg(loaded)
    assert samples(loaded) == expected
    archive_months(loaded, 202402)
    assert days(loaded, "fact_archive") == ["2024-01-05", "2024-01-06"] and days(loaded, "fact_measurement") == ["2024-02-05"]
    assert run_pipeline(loaded, "p", refresh=True).star_added["fact_measurement"] == 0
    assert samples(loaded) == expected


def test_withdrawn_loads_leave_the_archive(loaded):
    land(loaded, "b", reading("2024-01-05"))
    archive_months(loaded, 202402)
    withdraw_load(loaded, "a")
    assert days(loaded, "fact_archive") == [] and days(loaded, "fact_measurement") == ["2024-01-05"]
    assert samples(loaded) == {"2024-01-05": 1}
