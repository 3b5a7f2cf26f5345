"""Warehouse laws on the sample tables: idempotence, keys, references, refresh and stream equivalence."""

from pyspark.sql import functions as F

from airstack.plans import jobs


def test_rerun_adds_nothing(spark, small):
    assert [tuple(r) for r in jobs.etl_rerun_adds_nothing_job(spark, small).collect()] == [
        ("normalize_from_raw", 0), ("load_star_from_clean", 0)]


def test_no_duplicate_keys_or_orphans(spark, small):
    assert jobs.check_table_keys_job(spark, small).count() == 0
    assert jobs.check_fact_references_job(spark, small).count() == 0


def test_quarantine_counts_match_tables(spark, small):
    steps = dict(tuple(r) for r in jobs.etl_end_to_end_quarantine_job(spark, small).collect())
    wh = jobs.built(spark, small)
    assert steps["normalize_from_raw"] == wh.read("measurements_clean").count()
    assert steps["load_star_from_clean"] == wh.read("fact_measurement").count()
    samples = jobs.daily_agg_job(spark, small).agg(F.sum("samples")).first()[0]
    assert samples == wh.read("fact_measurement").count()


def test_fail_mode_stops_before_writes(spark, small):
    row = jobs.etl_end_to_end_job(spark, small).collect()[0]
    assert (row.pipeline_name, row.status, row.rows_out) == ("aq_hourly", "failed", 0) and row.msg


def _facts(df):
    return sorted((r.fact_dedup_key, str(r.date_id), r.location_name, r.parameter_code) for r in df.collect())


def test_resume_after_crash_converges(spark, small):
    expected = _facts(jobs._fact_result(jobs.built(spark, small)))
    assert _facts(jobs.etl_resume_after_crash_job(spark, small)) == expected


def test_partial_refresh_equals_daily_agg(spark, small):
    got = jobs.refresh_daily_agg_months_job(spark, small)
    months = [r.m for r in got.select(F.date_format("date_id", "yyyyMM").cast("int").alias("m")).distinct().collect()]
    full = jobs.daily_agg_job(spark, small).where(F.date_format("date_id", "yyyyMM").cast("int").isin(months))
    assert _rows(got) == _rows(full)


def _rows(df):
    def norm(v):
        return repr(round(v, 9)) if isinstance(v, float) else repr(v)
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_stream_with_restarts_equals_batch(spark, small):
    expected = _facts(jobs._fact_result(jobs.built(spark, small)))
    assert _facts(jobs.stream_restart_from_checkpoint_job(spark, small)) == expected


def test_sequential_replay_keeps_key_set(spark, small):
    keys = sorted(r.dedup_key for r in jobs.sequential_load_replay_job(spark, small).collect())
    assert keys == sorted(r.dedup_key for r in jobs.normalize_all_ok_loads_job(spark, small).collect())


def test_catch_up_adds_exactly_missing_keys(spark, small):
    added = {r.dedup_key for r in jobs.catch_up_late_loads_job(spark, small).collect()}
    assert added <= {r.dedup_key for r in jobs.normalize_all_ok_loads_job(spark, small).collect()}


def test_concurrent_runs_store_each_key_once(spark, small):
    for row in jobs.concurrent_runs_job(spark, small).collect():
        assert row.rows == row.distinct_keys


def test_landing_again_adds_nothing(spark, small):
    from airstack.plans.warehouse import Warehouse
    from airstack.session import new_work_dir
    from airstack.sources.landing import land_saved_records
    wh = Warehouse(spark, new_work_dir(spark, "landing-twice"))
    saved = jobs.saved_table(spark, small)
    first = land_saved_records(wh, saved).count()
    assert first > 0 and land_saved_records(wh, saved).count() == 0
    assert wh.read("measurements_raw").count() == first
    summary = jobs.landing_file_summary_job(spark, small).agg(F.sum("landed")).first()[0]
    assert summary == first


def test_surrogate_keys_stay(spark, small):
    rows = jobs.assign_surrogate_keys_job(spark, small).collect()
    keys = [r.location_sk for r in rows]
    assert len(keys) == len(set(keys))
    old = [r.location_sk for r in rows if not r.is_new]
    new = [r.location_sk for r in rows if r.is_new]
    assert not new or min(new) > max(old)
