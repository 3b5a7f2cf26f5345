"""Physical plans: pruning, pushed filters, broadcast joins and no Python in the hot path."""

import re

from airstack.operators import dims
from airstack.operators.dims import FILTER_KEYS, insert_if_absent, leave_out_stored, likely_matches
from airstack.operators.normalize import typed_rows
from airstack.plans import jobs
from airstack.plans.pipeline import eligible_raw
from airstack.plans.warehouse import Warehouse


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_one_load_prunes_partitions(spark, small):
    plan = _plan(jobs.scan_one_load_job(spark, small))
    # An empty load id is stored as null, so the filter looks at the id with that undone.
    assert re.search(r"PartitionFilters: \[\(?coalesce\(load_id#\d+, \) = [^\]]+\]", plan), plan


def test_time_range_reads_only_its_months(spark, small):
    plan = _plan(jobs.scan_time_range_job(spark, small))
    assert "PartitionFilters: [month_id" in plan and "IN (202402,202403)]" in plan


def test_dashboard_reads_only_its_months(spark, small):
    plan = _plan(jobs.daily_agg_range_job(spark, small))
    assert "PartitionFilters: [month_id" in plan and "IN (202402,202403,202404)]" in plan


def test_daily_agg_broadcasts_dimensions_and_stays_in_jvm(spark, small):
    plan = _plan(jobs.daily_agg_job(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_normalize_has_no_python_and_prunes_columns(spark, small):
    plan = _plan(jobs.reject_invalid_rows_job(spark, small))
    assert "Python" not in plan
    assert "ReadSchema: struct<raw_id:bigint,load_id:string,payload:string>" in plan
    assert "ReadSchema: struct<load_id:string,status:string,recorded_at:timestamp>" in plan


def test_filtered_payloads_are_parsed_once(spark, small):
    raw = jobs.raw_table(spark, small)
    assert typed_rows(raw).where("reason is null")._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_small_batch_leaves_stored_keys_where_they_are(spark):
    """Stored rows whose key isn't in a small batch drop out before any shuffle; a large batch is joined as it is."""
    stored = spark.range(100_000).selectExpr("1 as month_id", "md5(cast(id as string)) as dedup_key")
    batch = spark.range(99_990, 100_010).selectExpr("1 as month_id", "md5(cast(id as string)) as dedup_key")
    for rows, kept in ((20, 10), (FILTER_KEYS + 1, 100_000)):
        likely = likely_matches(stored, batch, "dedup_key", rows)
        assert likely.count() == kept and "Exchange hashpartitioning" not in _plan(likely)
        assert insert_if_absent(batch, likely, ["month_id", "dedup_key"]).count() == 10


def test_no_row_is_shuffled_to_be_compared_with_an_empty_table(spark, tmp_path):
    batch = spark.range(10).selectExpr("md5(cast(id as string)) as dedup_key")
    fresh = insert_if_absent(batch, Warehouse(spark, str(tmp_path)).read("measurements_clean", [202401]), ["dedup_key"])
    plan = _plan(fresh)
    assert fresh.count() == 10 and "Join" not in plan and "Exchange" not in plan


def test_no_row_is_shuffled_to_find_those_of_some_loads(spark, small, tmp_path):
    """Also where the planner knows nothing of the list's size."""
    loads = spark.createDataFrame([("a",), ("a",)], "load_id string")
    wh = Warehouse(spark, str(tmp_path), [f"{small}/measurements_raw.parquet"])
    plan = _plan(eligible_raw(wh, loads=loads))
    assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin" not in plan, plan


def test_large_batch_is_not_shuffled_where_all_or_nothing_is_stored(spark, monkeypatch):
    """Whole rows are joined with the stored ones only where many rows of a large batch are stored and many are not."""
    monkeypatch.setattr(dims, "FILTER_KEYS", 50)
    key = "if(id = 7, null, if(id % 3 = 0, concat('k', id), md5(cast(id as string)))) as dedup_key"
    batch = spark.range(200).selectExpr("id", key)
    for first, moved in ((200, False), (0, False), (20, False), (100, True)):
        fresh = leave_out_stored(batch, spark.range(first, 400).selectExpr(key), "dedup_key", 200)
        assert {r["id"] for r in fresh.collect()} == {*range(first), 7}
        assert ("LeftAnti" in _plan(fresh)) == moved


def test_loads_that_are_stored_as_a_whole_are_not_joined_again(spark, monkeypatch):
    """Of a large batch that is stored in part, only the loads with new keys are compared row by row."""
    monkeypatch.setattr(dims, "FILTER_KEYS", 50)
    batch = spark.range(400).selectExpr("id", "md5(cast(id as string)) as dedup_key", "nullif(concat('load ', id div 40), 'load 9') as load_id")
    stored = batch.where("id < 130").select("dedup_key")
    rows, sure = dims.absent_rows(batch, stored, "dedup_key", 400, "load_id")
    assert {r["id"] for r in rows.collect()} == {*range(120, 400)} and not sure
    assert {r["id"] for r in leave_out_stored(batch, stored, "dedup_key", 400, "load_id").collect()} == {*range(130, 400)}
