"""What a stop, a lost process or a late file leaves behind, and how the next run repairs it."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from airstack.functions.payload import extract_fields
from airstack.operators.aggregates import daily_agg
from airstack.plans.pipeline import refresh_daily_agg, run_pipeline
from airstack.plans.warehouse import Warehouse
from airstack.session import new_work_dir
from airstack.sources.landing import land_folder, land_payloads
from airstack.streaming.registry_stream import catch_up_late_rows


def reading(day, value="1.5", place="Quay"):
    return f'{{"id":"{place}{day}","date_utc":"{day}T10:00:00Z","location":"{place}","parameter":"no2","unit":"ppm","value":{value}}}'


def land(wh, load, *payloads):
    land_payloads(wh, wh.spark.createDataFrame([(p,) for p in payloads], "payload string"), load, "made_up_feed")


def stored_equals_facts(wh):
    now = daily_agg(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter"))
    key = ["date_id", "location_name", "parameter_code", "samples", "value_avg"]
    return sorted(map(tuple, wh.read("mv_daily_agg").select(key).collect())) == sorted(map(tuple, now.select(key).collect()))


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_work_dir(spark, "recovery"))


def stop_at(stage):
    def stop(name):
        if name == stage:
            raise RuntimeError("stopped " + "here " * 2000)

    return stop


def test_stop_between_facts_and_refresh(wh):
    land(wh, "a", reading("2024-01-05"), reading("2024-02-05"))
    with pytest.raises(RuntimeError):
        run_pipeline(wh, "p", refresh=True, after_write=stop_at("fact_measurement"))
    assert wh.read("mv_daily_agg").isEmpty()
    messages = wh.read("error_log").select("message").collect()
    assert messages and all(r["message"].endswith("here " * 2000) for r in messages)
    run_pipeline(wh, "p", refresh=True)
    assert wh.read("mv_daily_agg").count() == 2 and stored_equals_facts(wh)


@pytest.mark.parametrize("months", [None, [202401, 202402]])
def test_aggregate_rows_without_facts_disappear(wh, months):
    land(wh, "a", reading("2024-01-05"), reading("2024-03-05"))
    run_pipeline(wh, "p", refresh=True)
    extra = wh.read("mv_daily_agg").where("month_id = 202401").withColumn("month_id", F.lit(202402)).checkpoint()
    wh.append(extra, "mv_daily_agg")
    refresh_daily_agg(wh, months)
    assert wh.read("mv_daily_agg").count() == 2 and stored_equals_facts(wh)


def test_lock_of_a_lost_process_expires_and_a_live_one_holds(wh, tmp_path):
    wh = Warehouse(wh.spark, str(tmp_path))
    os.makedirs(tmp_path / "_writer")
    (tmp_path / "_writer" / "7").touch()
    with pytest.raises(TimeoutError):
        with wh.writer_lock(timeout_s=1):
            pass
    old = time.time() - 3600
    os.utime(tmp_path / "_writer" / "7", (old, old))
    with wh.writer_lock(timeout_s=5):
        assert (tmp_path / "_writer" / "8").exists()
    assert not (tmp_path / "_writer" / "8").exists()


@pytest.mark.parametrize("stage", ["load_registry", "measurements_raw", "refused_lines"])
def test_landing_stopped_after_a_write_is_completed(wh, tmp_path, monkeypatch, stage):
    """The files hold made-up readings and one deliberately broken line."""
    (tmp_path / "a.json").write_text("\n".join([reading("2024-01-05"), reading("2024-01-05"), "{broken", ""]))
    (tmp_path / "b.json").write_text(reading("2024-01-06"))
    append = Warehouse.append

    def stopping(self, df, table, metrics=None):
        out = append(self, df, table, metrics)
        stop_at(stage)(table)
        return out

    monkeypatch.setattr(Warehouse, "append", stopping)
    with pytest.raises(RuntimeError):
        land_folder(wh, str(tmp_path), "made_up_feed")
    monkeypatch.setattr(Warehouse, "append", append)
    for _ in range(2):
        land_folder(wh, str(tmp_path), "made_up_feed", lambda: dt.datetime.now(dt.timezone.utc))
        assert wh.raw().count() == 3 and wh.raw().select("raw_id").distinct().count() == 3
        assert wh.read("refused_lines").select("line_no", "line").collect() == [(3, "{broken")]
        assert sorted(r["rows_ingested"] for r in wh.registry().where("status = 'ok'").collect()) == [1, 2]


def test_late_rows_are_caught_up_once(wh):
    land(wh, "a", reading("2024-01-05"))
    run_pipeline(wh, "p", refresh=True)
    assert catch_up_late_rows(wh, refresh=True) is None
    for late in ("2024-01-06", "2024-02-07"):
        at = dt.datetime.now(dt.timezone.utc) + dt.timedelta(minutes=1)
        wh.append(wh.spark.createDataFrame([(int(late[-1]), "a", "made_up_feed", reading(late), at)], wh.schema("measurements_raw")), "measurements_raw")
        assert catch_up_late_rows(wh, refresh=True).star_added["fact_measurement"] == 1
        assert catch_up_late_rows(wh, refresh=True) is None
    assert wh.read("fact_measurement").count() == 3 and stored_equals_facts(wh)


def test_number_under_an_escaped_key_keeps_its_spelling(spark):
    payloads = [r'{"value":12.50}', r'{"\u0076alue":12.50}', r'{"note":"a \": 7","value":1e3}', r'{"x":{"value":3.0},"value":-0.10}']
    found = extract_fields(spark.createDataFrame([(p,) for p in payloads], "payload string")).select("value").collect()
    assert [r["value"] for r in found] == ["12.50", "12.50", "1e3", "-0.10"]
