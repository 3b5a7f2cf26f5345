"""Taking back a load: who takes over, what stays, and what a stop in between leaves for the next call."""

import os

import pytest
from pyspark.sql import functions as F

from airstack.operators.registry import current_load_status
from airstack.plans import jobs
from airstack.plans.pipeline import run_pipeline, stale_months
from airstack.plans.withdrawal import withdraw_load
from tests.test_recovery import land, reading, stop_at, stored_equals_facts, wh

__all__ = ["wh"]

WRITES = ["load_registry", "measurements_clean without the load", "measurements_clean", "fact_measurement without the load", "fact_measurement"]


def facts(wh):
    return sorted((r["date_id"].isoformat(), r["value_num"], r["load_id"]) for r in wh.read("fact_measurement").collect())


def files(wh, table, month):
    folder = os.path.join(wh.path(table).removeprefix("file:"), f"month_id={month}")
    return {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in os.listdir(folder)}


@pytest.fixture
def loaded(wh):
    """The bad load comes first, so its copies are stored; made-up readings."""
    land(wh, "bad", *(reading(day) for day in ("2024-01-05", "2024-02-05", "2024-02-06")))
    land(wh, "good", reading("2024-02-05"), reading("2024-03-05"), reading("2024-01-07", "\"x\""))
    land(wh, "later", reading("2024-02-05"), reading("2024-03-06"))
    run_pipeline(wh, "p", on_error="quarantine", refresh=True)
    return wh


AFTER = [("2024-02-05", 1.5, "good"), ("2024-03-05", 1.5, "good"), ("2024-03-06", 1.5, "later")]


def test_copies_take_over_and_other_months_stay(loaded):
    members = sorted(map(tuple, loaded.read("dim_location").collect()))
    untouched = {table: files(loaded, table, 202403) for table in ("measurements_clean", "fact_measurement", "mv_daily_agg")}
    assert withdraw_load(loaded, "bad") == {"measurements_clean": 1, "fact_measurement": 1}
    for _ in range(2):
        assert facts(loaded) == AFTER and stored_equals_facts(loaded) and stale_months(loaded) == []
        assert sorted(r["load_id"] for r in loaded.read("measurements_clean").collect()) == ["good", "good", "later"]
        assert {r["load_id"]: r["status"] for r in current_load_status(loaded.registry()).collect()} == {"bad": "failed", "good": "ok", "later": "ok"}
        assert withdraw_load(loaded, "bad") == {"measurements_clean": 0, "fact_measurement": 0}
        run_pipeline(loaded, "p", on_error="quarantine", refresh=True)
    assert untouched == {table: files(loaded, table, 202403) for table in untouched}
    assert loaded.raw().count() == 8 and sorted(map(tuple, loaded.read("dim_location").collect())) == members
    assert loaded.registry().where("load_id = 'bad' and status = 'failed'").count() == 1
    assert loaded.read("run_events").where("task_name = 'withdraw_load' and status = 'ok'").count() == 3


@pytest.mark.parametrize("stage", WRITES)
def test_stopped_and_repeated(loaded, stage):
    with pytest.raises(RuntimeError):
        withdraw_load(loaded, "bad", after_write=stop_at(stage))
    withdraw_load(loaded, "bad")
    assert facts(loaded) == AFTER and stored_equals_facts(loaded)


def test_equals_a_warehouse_that_never_had_the_load(spark, small):
    found = jobs.withdraw_load_job(spark, small)
    ok = jobs.gate_ok_loads(jobs.raw_table(spark, small), jobs.registry_table(spark, small))
    bad = ok.groupBy("load_id").count().orderBy(F.desc("count"), "load_id").first()["load_id"]
    wh = jobs.new_warehouse(spark, small, "without", jobs.registry_table(spark, small).where(F.col("load_id") != bad))
    run_pipeline(wh, "p", on_error="quarantine")
    expected = jobs._facts_named(wh).select(found.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and found.where(F.col("load_id") == bad).isEmpty()
    assert found.count() > 0


def test_unknown_load(loaded):
    before = facts(loaded)
    assert withdraw_load(loaded, "none") == {"measurements_clean": 0, "fact_measurement": 0}
    assert facts(loaded) == before
