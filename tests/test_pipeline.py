"""The golden scenario through the warehouse: runs in sequence, reruns, refreshes and failures."""

import pytest
from pyspark.sql import functions as F

from airstack.operators import dims
from airstack.operators.aggregates import daily_agg
from airstack.operators.runlog import run_log
from airstack.plans.pipeline import RejectedRowsError, refresh_daily_agg, run_pipeline
from airstack.plans.warehouse import Warehouse
from airstack.session import new_work_dir
from golden import EXPECTED_KEYS, load_id, raw_frame, registry_frame


@pytest.fixture(scope="module")
def golden_wh(spark):
    wh = Warehouse(spark, new_work_dir(spark, "golden"))
    wh.append(raw_frame(spark), "measurements_raw")
    wh.append(registry_frame(spark), "load_registry")
    return wh


def _counts(wh):
    return {t: wh.read(t).count() for t in ("measurements_clean", "dim_parameter", "dim_location", "dim_date",
                                             "fact_measurement")}


def test_runs_in_sequence(spark, golden_wh):
    wh = golden_wh
    first = run_pipeline(wh, "aq_hourly")
    assert first.status == "ok" and first.steps == [("normalize_from_raw", 9), ("load_star_from_clean", 8)]
    clean = {r.raw_id: r.dedup_key for r in wh.read("measurements_clean").collect()}
    assert clean == EXPECTED_KEYS
    assert _counts(wh) == {"measurements_clean": 9, "dim_parameter": 3, "dim_location": 3, "dim_date": 4,
                           "fact_measurement": 8}
    months = {r.month_id: r["count"] for r in wh.read("fact_measurement").groupBy("month_id").count().collect()}
    assert months == {202401: 5, 202402: 3}
    units = {r.parameter_code: r.unit_default for r in wh.read("dim_parameter").collect()}
    assert units["no2"] == "µg/m³"
    run = run_log(wh.read("run_events")).collect()[0]
    assert (run.status, run.rows_out, run.msg) == ("ok", 17, "done")

    dims_before = sorted(wh.read("dim_location").collect())
    second = run_pipeline(wh, "aq_hourly")
    assert second.steps == [("normalize_from_raw", 0), ("load_star_from_clean", 0)]
    assert sorted(wh.read("dim_location").collect()) == dims_before

    third = run_pipeline(wh, "aq_hourly", load_id=load_id(3))
    assert third.steps == [("normalize_from_raw", 1), ("load_star_from_clean", 1)]
    assert wh.read("dim_date").count() == 5
    fourth = run_pipeline(wh, "aq_hourly", load_id=load_id(4), refresh=True)
    assert fourth.steps == [("normalize_from_raw", 1), ("load_star_from_clean", 1)]
    refresh_daily_agg(wh)
    agg = {(str(r.date_id), r.location_name, r.parameter_code): r for r in wh.read("mv_daily_agg").collect()}
    jan31 = agg[("2024-01-31", "North", "pm25")]
    assert (jan31.value_avg, jan31.value_min, jan31.value_max, jan31.samples) == (30.0, 10.0, 60.0, 5)
    feb02 = agg[("2024-02-02", "South", "no2")]
    assert (feb02.value_avg, feb02.value_min, feb02.value_max, feb02.samples) == (8.5, 0.5, 12.5, 3)
    feb03 = agg[("2024-02-03", "North", "pm25")]
    assert (feb03.value_avg, feb03.samples) == (6.0, 2)
    assert wh.read("mv_daily_agg").agg(F.sum("samples")).first()[0] == wh.read("fact_measurement").count()


def test_failing_run_changes_no_data_and_is_logged(spark):
    wh = Warehouse(spark, new_work_dir(spark, "golden-bad"))
    # Made-up payloads: one with an impossible date, one valid.
    bad = [(1, 1, '{"id":"x","date_utc":"2024-02-30T00:00:00Z","parameter":"pm25","unit":"u","value":1}'),
           (2, 1, '{"id":"y","date_utc":"2024-02-01T00:00:00Z","location":"A","parameter":"pm25","unit":"u","value":1}')]
    wh.append(raw_frame(spark, bad), "measurements_raw")
    wh.append(registry_frame(spark), "load_registry")
    with pytest.raises(RejectedRowsError):
        run_pipeline(wh, "aq_hourly")
    assert _counts(wh) == {t: 0 for t in _counts(wh)}
    run = run_log(wh.read("run_events")).collect()[0]
    assert run.status == "failed" and run.rows_out == 0 and run.msg
    errors = wh.read("error_log").collect()
    assert {e.phase for e in errors} == {"transform", "overall"}
    assert any(e.raw_id == 1 and e.message == "bad_date_utc" and load_id(1) in e.context for e in errors)

    result = run_pipeline(wh, "aq_hourly", on_error="quarantine")
    assert result.status == "partial" and result.steps == [("normalize_from_raw", 1), ("load_star_from_clean", 1)]


def test_partial_refresh_equals_full(spark, golden_wh):
    wh = golden_wh
    refresh_daily_agg(wh, [202402])
    stored = sorted(tuple(r) for r in wh.read("mv_daily_agg").drop("month_id").collect())
    fresh = daily_agg(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter"))
    assert stored == sorted(tuple(r) for r in fresh.drop("month_id").collect())


def test_land_payloads_then_run(spark):
    from airstack.sources.landing import land_payloads
    wh = Warehouse(spark, new_work_dir(spark, "land-payloads"))
    # Made-up payloads: one reading twice, one truncated line and one bare number.
    lines = ['{"id":"a","date_utc":"2024-03-01T10:00:00Z","location":"East","parameter":"o3","unit":"ppm","value":0.04}',
             '{"id":"a","date_utc":"2024-03-01T10:00:00Z","location":"East","parameter":"o3","unit":"ppm","value":0.04}',
             '{"id":"b","date_utc":', '7']
    df = spark.createDataFrame([(i + 1, p) for i, p in enumerate(lines)], "line_no long, payload string")
    assert land_payloads(wh, df, load_id(9), "api", "upload.jsonl") == {"landed": 3, "refused": 1}
    result = run_pipeline(wh, "aq_hourly")
    assert result.steps == [("normalize_from_raw", 1), ("load_star_from_clean", 1)]
    assert sorted(r.raw_id for r in wh.read("measurements_raw").collect()) == [1, 2, 3]


def test_large_runs_add_the_same_rows(spark, monkeypatch):
    """Runs over more rows than can be sent to all tasks: a first one, one that adds nothing, and one with a new load."""
    monkeypatch.setattr(dims, "FILTER_KEYS", 1)
    wh = Warehouse(spark, new_work_dir(spark, "golden-large"))
    wh.append(raw_frame(spark), "measurements_raw")
    wh.append(registry_frame(spark), "load_registry")
    assert [n for _, n in run_pipeline(wh, "aq_hourly").steps] == [9, 8]
    assert {r.raw_id: r.dedup_key for r in wh.read("measurements_clean").collect()} == EXPECTED_KEYS
    assert [n for _, n in run_pipeline(wh, "aq_hourly").steps] == [0, 0]
    assert [n for _, n in run_pipeline(wh, "aq_hourly", load_id=load_id(3)).steps] == [1, 1]
