"""Ready-made warehouse jobs, each a function of (spark, input folder) returning a DataFrame.

The input folder holds the warehouse's raw inputs as Parquet tables:
``measurements_raw``, ``load_registry``, ``saved_records`` and ``run_events``.
Jobs that need a built warehouse land the raw rows and the registry into a
warehouse under the shared folder (``spark.checkpoint.dir``) and run the
pipeline there; read-only jobs share one such warehouse per input folder,
and jobs that change a warehouse build their own.

Job parameters that the input does not fix (a load, a time, a window) are
chosen from the data or stated as constants below.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack import schemas
from airstack.operators import reports
from airstack.operators.aggregates import AGG_COLUMNS, daily_agg, date_bounds, rolling_day_mean, touched_months
from airstack.operators.checks import check_keys, check_references
from airstack.operators.dims import LOCATION_KEY
from airstack.operators.facts import FACT_KEY, lookup_location, lookup_parameter
from airstack.operators.normalize import (CLEAN_COLUMNS, cast_measurements, clean_batch, filter_required,
                                          rejected_rows, typed_rows)
from airstack.functions.payload import extract_fields
from airstack.operators.registry import (current_load_status, gate_ok_loads, late_landed_rows, load_reconciliation,
                                         pending_loads, registry_as_of)
from airstack.operators.runlog import run_log, run_summary, task_log
from airstack.operators.stations import nearby_locations, stuck_sensors
from airstack.plans.archive import archive_months
from airstack.plans.pipeline import (STAR_TABLES, RejectedRowsError, load_star, normalize, refresh_daily_agg,
                                     run_pipeline)
from airstack.plans.registration import register_unregistered
from airstack.plans.views import scan_load, scan_time_range, star_view
from airstack.plans.warehouse import Warehouse
from airstack.plans.withdrawal import withdraw_load
from airstack.session import new_work_dir, use_utc
from airstack.sources import landing
from airstack.streaming.registry_stream import catch_up_late_rows, replay_registry, stream_pipeline

PIPELINE = "aq_hourly"

# Parameters of the parameterised jobs.
STALE_SINCE = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)       # stale_aggregate_rows, archive_old_months: what the first run sees
ARCHIVED_BEFORE = 202402                               # archive_old_months: first month that stays
LATE_DAYS = 7                                          # late_measurements: K days
NEARBY_METRES = 2000                                   # nearby_locations: distance D
STUCK_TIMES = 3                                        # stuck_sensors: K times
RANGE_START = dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc)      # scan_time_range: S (inclusive)
RANGE_END = dt.datetime(2024, 3, 20, 12, tzinfo=dt.timezone.utc)    # scan_time_range: E (exclusive)
RANGE_PARAMETER = "pm25"                               # scan_time_range: C
SERIES_STATION = "Brannock Yard"                       # station_time_series: N
SERIES_PARAMETER = "pm25"                              # station_time_series: C
SERIES_START = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
SERIES_END = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
DASHBOARD_FIRST = dt.date(2024, 2, 15)                 # daily_agg_range: D1
DASHBOARD_LAST = dt.date(2024, 4, 10)                  # daily_agg_range: D2
DASHBOARD_PARAMETER = "no2"                            # daily_agg_range: C


# ---------------------------------------------------------------- inputs

def _table(spark: SparkSession, sf_dir: str, name: str, schema) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schema).parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def raw_table(spark, sf_dir):
    return _table(spark, sf_dir, "measurements_raw", schemas.MEASUREMENTS_RAW)


def registry_table(spark, sf_dir):
    return _table(spark, sf_dir, "load_registry", schemas.LOAD_REGISTRY)


def saved_table(spark, sf_dir):
    return _table(spark, sf_dir, "saved_records", schemas.SAVED_RECORDS)


def events_table(spark, sf_dir):
    return _table(spark, sf_dir, "run_events", schemas.RUN_EVENTS)


def biggest_load(spark, sf_dir) -> str | None:
    """The load with the most landed rows (ties: smallest id)."""
    row = (raw_table(spark, sf_dir).groupBy("load_id").count()
           .orderBy(F.col("count").desc(), F.col("load_id")).first())
    return None if row is None else row["load_id"]


def registry_midpoint(spark, sf_dir) -> dt.datetime:
    """The instant halfway between the first and last registry version."""
    row = registry_table(spark, sf_dir).agg(F.min(F.unix_micros("recorded_at")).alias("a"),
                                            F.max(F.unix_micros("recorded_at")).alias("b")).first()
    micros = 0 if row["a"] is None else (row["a"] + row["b"]) // 2
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def new_warehouse(spark, sf_dir, name: str, registry: DataFrame | None = None, by_load: bool = False) -> Warehouse:
    """A fresh warehouse that reads the input's raw rows in place, with the registry copied.

    With ``by_load`` it reads the rows landed by load, for runs that read single loads.
    """
    raw = landed(spark, sf_dir) if by_load else f"{sf_dir.rstrip('/')}/measurements_raw.parquet"
    wh = Warehouse(spark, new_work_dir(spark, name), [raw])
    wh.append(registry if registry is not None else registry_table(spark, sf_dir), "load_registry")
    return wh


_SHARED: dict[tuple, dict] = {}
_SHARED_GUARD = threading.RLock()


def _input_version(spark, sf_dir) -> tuple:
    """Session, folder, and names, sizes and times of the files with raw rows and registry versions."""
    jvm, found = spark.sparkContext._jvm, []
    for name in ("measurements_raw", "load_registry"):
        path = jvm.org.apache.hadoop.fs.Path(f"{sf_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return spark.sparkContext.applicationId, sf_dir.rstrip("/"), tuple(found)


def landed(spark, sf_dir) -> str:
    """Path of the input's raw rows, landed once and partitioned by load, for jobs that read single loads."""
    key = (*_input_version(spark, sf_dir), "landed")
    with _SHARED_GUARD:
        if key not in _SHARED:
            wh = Warehouse(spark, new_work_dir(spark, "wh-landed"))
            wh.append(raw_table(spark, sf_dir), "measurements_raw")
            _SHARED[key] = {"path": wh.path("measurements_raw")}
        return _SHARED[key]["path"]


def _shared(spark, sf_dir, kind: str) -> dict:
    """A memoised warehouse per session and input folder.

    ``base``: one quarantine run into an empty warehouse (and, on request, a full refresh).
    ``rerun``: the same, run a second time, then fully refreshed.
    """
    key = (*_input_version(spark, sf_dir), kind)
    with _SHARED_GUARD:
        if key not in _SHARED:
            wh = new_warehouse(spark, sf_dir, f"wh-{kind}")
            first = run_pipeline(wh, PIPELINE, on_error="quarantine")
            state = {"wh": wh, "first": first, "refreshed": False}
            if kind == "rerun":
                state["second"] = run_pipeline(wh, PIPELINE, on_error="quarantine")
                refresh_daily_agg(wh)
                state["refreshed"] = True
            _SHARED[key] = state
        return _SHARED[key]


def built(spark, sf_dir) -> Warehouse:
    return _shared(spark, sf_dir, "base")["wh"]


def built_refreshed(spark, sf_dir) -> Warehouse:
    state = _shared(spark, sf_dir, "base")
    with _SHARED_GUARD:
        if not state["refreshed"]:
            refresh_daily_agg(state["wh"])
            state["refreshed"] = True
    return state["wh"]


def _clean(wh: Warehouse) -> DataFrame:
    return wh.read("measurements_clean")


def _steps(spark, steps) -> DataFrame:
    return spark.createDataFrame([(s, int(n)) for s, n in steps], "step string, affected bigint")


def _table_counts(spark, added: dict) -> DataFrame:
    return spark.createDataFrame([(t, int(added.get(t, 0))) for t in STAR_TABLES],
                                 "table_name string, rows_added bigint")


def _agg_out(df: DataFrame) -> DataFrame:
    return df.select(*AGG_COLUMNS)


def _facts_named(wh: Warehouse) -> DataFrame:
    """Facts with their station name and parameter code (and coordinates)."""
    loc = wh.read("dim_location").select("location_sk", "location_name", "latitude", "longitude")
    par = wh.read("dim_parameter").select("parameter_sk", "parameter_code")
    return wh.read("fact_measurement").join(loc, "location_sk").join(par, "parameter_sk")


def _fact_result(wh: Warehouse) -> DataFrame:
    return _facts_named(wh).select("fact_dedup_key", "date_id", "measured_at_utc", "value_num", "location_name",
                                   "parameter_code", "load_id")


# ---------------------------------------------------------------- registry and landing reports

def load_reconciliation_job(spark, sf_dir):
    """Ok loads: reported row count against rows actually landed."""
    return load_reconciliation(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def load_quality_job(spark, sf_dir):
    """Per load: raw rows split into dropped, rejected, duplicate and clean."""
    return reports.load_quality(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def duplicate_payload_job(spark, sf_dir):
    """Readings delivered more than once, their loads and spellings."""
    return reports.duplicate_payloads(raw_table(spark, sf_dir))


def pending_loads_job(spark, sf_dir):
    """Landed loads not read yet (running, failed or never registered)."""
    return pending_loads(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def late_landed_rows_job(spark, sf_dir):
    """Rows landed after their ok load was closed."""
    return late_landed_rows(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def current_load_status_job(spark, sf_dir):
    """The current registry version of every load."""
    return current_load_status(registry_table(spark, sf_dir))


def gate_ok_loads_job(spark, sf_dir):
    """Raw rows of loads currently ok."""
    return gate_ok_loads(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def register_unregistered_loads_job(spark, sf_dir):
    """Register loads landed without a registry entry, in a fresh warehouse."""
    wh = new_warehouse(spark, sf_dir, "wh-register")
    return register_unregistered(wh)


def land_saved_records_job(spark, sf_dir):
    """Land the saved record files into a fresh warehouse, one registered load per file."""
    wh = Warehouse(spark, new_work_dir(spark, "wh-landing"))
    rows = landing.land_saved_records(wh, saved_table(spark, sf_dir))
    return rows.select("file_path", "line_no", "src", "payload", "load_id", "raw_id")


def refused_saved_lines_job(spark, sf_dir):
    """Saved lines refused at landing."""
    return landing.refused_lines(saved_table(spark, sf_dir))


def landing_file_summary_job(spark, sf_dir):
    """Per saved file: deliveries, lines, blank, refused and landed."""
    return landing.file_summary(saved_table(spark, sf_dir))


def raw_partition_layout_job(spark, sf_dir):
    """Raw rows, payload bytes and landing times of each load, from a raw table divided by load."""
    wh = Warehouse(spark, new_work_dir(spark, "wh-layout"))
    landing.land_stored_rows(wh, raw_table(spark, sf_dir))
    return wh.raw().groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))


def payload_key_profile_job(spark, sf_dir):
    """Keys and JSON types of the payloads of each feed."""
    return reports.payload_key_profile(raw_table(spark, sf_dir))


def latest_readings_job(spark, sf_dir):
    """Each reading once, with the value delivered last."""
    return reports.latest_readings(raw_table(spark, sf_dir), registry_table(spark, sf_dir))


def scan_one_load_job(spark, sf_dir):
    """Raw rows of the biggest load, read from its partition only."""
    wh = Warehouse(spark, new_work_dir(spark, "wh-scan"), [landed(spark, sf_dir)])
    rows = scan_load(wh.raw(), biggest_load(spark, sf_dir))
    return rows.select("raw_id", "load_id", "src", "payload", "loaded_at")


# ---------------------------------------------------------------- payload steps

def extract_payload_fields_job(spark, sf_dir):
    """The nine payload keys of every raw row as text."""
    return extract_fields(raw_table(spark, sf_dir)).select("raw_id", "external_id", "date_utc", "location", "lat",
                                                           "lon", "parameter", "unit", "value")


def filter_required_fields_job(spark, sf_dir):
    """Raw rows having both a date_utc and a parameter."""
    return filter_required(extract_fields(raw_table(spark, sf_dir))).select("raw_id", "load_id")


def cast_measurements_job(spark, sf_dir):
    """Typed time, coordinates and value of every kept raw row."""
    kept = filter_required(extract_fields(raw_table(spark, sf_dir)))
    return cast_measurements(kept).select("raw_id", "measured_at_utc", "latitude", "longitude", "value_num")


def measurement_dedup_key_job(spark, sf_dir):
    """The dedup key of every raw row."""
    return reports.keyed_raw(raw_table(spark, sf_dir)).select("raw_id", "dedup_key")


def dedup_within_batch_job(spark, sf_dir):
    """One surviving raw row per dedup key, with the number of copies."""
    return reports.dedup_within_batch(raw_table(spark, sf_dir))


def reject_invalid_rows_job(spark, sf_dir):
    """Eligible raw rows failing validation, with their reason."""
    typed = typed_rows(gate_ok_loads(raw_table(spark, sf_dir), registry_table(spark, sf_dir)))
    return rejected_rows(typed)


def insert_if_absent_job(spark, sf_dir):
    """What waiting loads (not ok, or unregistered) would add to the clean table."""
    wh = built(spark, sf_dir)
    raw, registry = raw_table(spark, sf_dir), registry_table(spark, sf_dir)
    ok = current_load_status(registry).where(F.col("status") == "ok").select("load_id")
    waiting = raw.join(ok, "load_id", "left_anti")
    batch = clean_batch(typed_rows(waiting))
    fresh = batch.join(_clean(wh).select("dedup_key"), "dedup_key", "left_anti")
    return fresh.select("dedup_key", "load_id", "raw_id", "measured_at_utc", "parameter_code", "value_num")


# ---------------------------------------------------------------- normalize and star load

def normalize_all_ok_loads_job(spark, sf_dir):
    """Clean rows of all ok loads, as stored by a quarantine run into an empty warehouse."""
    return _clean(built(spark, sf_dir)).select(*[c for c in CLEAN_COLUMNS if c != "month_id"])


def normalize_one_load_job(spark, sf_dir):
    """Clean rows of the biggest load, whatever its status, into an empty warehouse."""
    wh = new_warehouse(spark, sf_dir, "wh-one-load", by_load=True)
    load = biggest_load(spark, sf_dir)
    with wh.writer_lock():
        normalize(wh, None, load, on_error="quarantine")
    return _clean(wh).select(*[c for c in CLEAN_COLUMNS if c != "month_id"])


def load_star_full_job(spark, sf_dir):
    """Rows added to each star table by loading all clean rows into an empty star schema."""
    return _table_counts(spark, _shared(spark, sf_dir, "base")["first"].star_added)


def load_star_one_load_job(spark, sf_dir):
    """Rows added to each star table from the clean rows of the biggest load."""
    wh = new_warehouse(spark, sf_dir, "wh-star-one", by_load=True)
    load = biggest_load(spark, sf_dir)
    with wh.writer_lock():
        norm = normalize(wh, None, load, on_error="quarantine")
        star = load_star(wh, load, norm.months)
    return _table_counts(spark, star.added)


def build_dim_parameter_job(spark, sf_dir):
    """The parameter dimension built from all clean rows."""
    return built(spark, sf_dir).read("dim_parameter").select("parameter_code", "unit_default", "parameter_sk")


def build_dim_location_job(spark, sf_dir):
    """The location dimension built from all clean rows."""
    return built(spark, sf_dir).read("dim_location").select(*LOCATION_KEY, "location_sk")


def build_dim_date_job(spark, sf_dir):
    """The calendar from the first to the last measured day."""
    return built(spark, sf_dir).read("dim_date")


def assign_surrogate_keys_job(spark, sf_dir):
    """Location keys after a second run with more loads: old keys kept, new keys above them."""
    registry = registry_table(spark, sf_dir)
    as_of = registry_midpoint(spark, sf_dir)
    wh = new_warehouse(spark, sf_dir, "wh-keys", registry_as_of(registry, as_of))
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    old_max = int(wh.read("dim_location").agg(F.max("location_sk")).first()[0] or 0)
    wh.append(registry.where(F.col("recorded_at") > F.lit(as_of)), "load_registry")
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    return (wh.read("dim_location")
            .select(*LOCATION_KEY, "location_sk", (F.col("location_sk") > F.lit(old_max)).alias("is_new")))


def lookup_location_job(spark, sf_dir):
    """Clean rows matched to their location member."""
    wh = built(spark, sf_dir)
    return lookup_location(_clean(wh), wh.read("dim_location")).select(
        "dedup_key", "location_sk", *LOCATION_KEY)


def lookup_parameter_job(spark, sf_dir):
    """Clean rows matched to their parameter member."""
    wh = built(spark, sf_dir)
    return lookup_parameter(_clean(wh), wh.read("dim_parameter")).select(
        "dedup_key", "parameter_sk", "parameter_code", "unit", "unit_default")


def load_fact_job(spark, sf_dir):
    """The facts loaded from all clean rows."""
    return built(spark, sf_dir).read("fact_measurement").select(
        "fact_dedup_key", "date_id", "month_id", "measured_at_utc", "value_num", "load_id", "location_sk",
        "parameter_sk")


def write_monthly_partitions_job(spark, sf_dir):
    """Facts per month partition."""
    facts = built(spark, sf_dir).read("fact_measurement")
    return facts.groupBy("month_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def clean_date_bounds_job(spark, sf_dir):
    """First and last measured day of the clean rows."""
    return date_bounds(_clean(built(spark, sf_dir)))


def touched_months_job(spark, sf_dir):
    """Months holding clean rows."""
    return touched_months(_clean(built(spark, sf_dir)))


# ---------------------------------------------------------------- end-to-end runs

def etl_end_to_end_job(spark, sf_dir):
    """The default (fail) mode run: the run's final log entry."""
    wh = new_warehouse(spark, sf_dir, "wh-fail")
    try:
        run_pipeline(wh, PIPELINE)
    except RejectedRowsError:
        pass
    return run_log(wh.read("run_events")).select("pipeline_name", "status", "rows_out", "msg")


def etl_end_to_end_quarantine_job(spark, sf_dir):
    """A quarantine run into an empty warehouse: rows added per step."""
    return _steps(spark, _shared(spark, sf_dir, "base")["first"].steps)


def etl_end_to_end_one_load_job(spark, sf_dir):
    """A quarantine run of the biggest load alone: rows added per step."""
    wh = new_warehouse(spark, sf_dir, "wh-run-one", by_load=True)
    result = run_pipeline(wh, PIPELINE, load_id=biggest_load(spark, sf_dir), on_error="quarantine")
    return _steps(spark, result.steps)


def etl_rerun_adds_nothing_job(spark, sf_dir):
    """The second of two quarantine runs on unchanged input: rows added per step."""
    return _steps(spark, _shared(spark, sf_dir, "rerun")["second"].steps)


def etl_with_refresh_job(spark, sf_dir):
    """A quarantine run that refreshes the months it touched: the stored aggregate."""
    wh = new_warehouse(spark, sf_dir, "wh-refresh")
    run_pipeline(wh, PIPELINE, on_error="quarantine", refresh=True)
    return _agg_out(wh.read("mv_daily_agg"))


def withdraw_load_job(spark, sf_dir):
    """The facts after the biggest ok load was taken back."""
    wh = new_warehouse(spark, sf_dir, "wh-withdraw")
    run_pipeline(wh, PIPELINE, on_error="quarantine", refresh=True)
    biggest = (gate_ok_loads(wh.raw(), wh.registry()).groupBy("load_id").count()
               .orderBy(F.desc("count"), "load_id").first())
    if biggest is not None:
        withdraw_load(wh, biggest["load_id"])
    return _facts_named(wh).select("fact_dedup_key", "date_id", "measured_at_utc", "value_num", "load_id",
                                   "location_name", "latitude", "longitude", "parameter_code")


def error_log_rows_job(spark, sf_dir):
    """Error rows of the rejected raw records of a quarantine run."""
    state = _shared(spark, sf_dir, "base")
    log = state["wh"].read("error_log")
    return (log.where((F.col("run_id") == state["first"].run_id) & F.col("raw_id").isNotNull())
            .select("raw_id", "task_name", "phase", "message", "context", "run_id"))


class _Crash(RuntimeError):
    """A simulated stop of a run (recovery drill)."""


def etl_resume_after_crash_job(spark, sf_dir):
    """Runs stopped after each write in turn, then one complete run: the resulting facts.

    The drill stops a run after the clean rows, after each dimension, and
    half-way through the fact write (only the first month's facts stored);
    each following run repairs what the previous one left.
    """
    wh = new_warehouse(spark, sf_dir, "wh-crash")
    for stop_after in ("measurements_clean", "dim_parameter", "dim_location", "dim_date"):
        def stop(name, target=stop_after):
            if name == target:
                raise _Crash(f"stopped after {name}")
        try:
            run_pipeline(wh, PIPELINE, on_error="quarantine", after_write=stop)
        except _Crash:
            pass
    _write_first_month_of_facts(wh)
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    return _fact_result(wh).select("fact_dedup_key", "date_id", "measured_at_utc", "value_num", "load_id",
                                   "location_name", "parameter_code")


def _write_first_month_of_facts(wh: Warehouse) -> None:
    """Store the facts of the first month only, as a fact write cut off half-way would."""
    from airstack.operators.facts import new_facts
    clean = _clean(wh)
    months = sorted(int(r["month_id"]) for r in touched_months(clean).collect())
    if not months:
        return
    first = clean.where(F.col("month_id") == months[0])
    stored = wh.read("fact_measurement", months[:1]).select("month_id", *FACT_KEY)
    wh.append(new_facts(first, wh.read("dim_location"), wh.read("dim_parameter"), stored), "fact_measurement")


def catch_up_late_loads_job(spark, sf_dir):
    """Clean rows a second run adds once loads that turned ok after the first run's registry are seen."""
    registry = registry_table(spark, sf_dir)
    as_of = registry_midpoint(spark, sf_dir)
    wh = new_warehouse(spark, sf_dir, "wh-catch-up", registry_as_of(registry, as_of))
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    wh.append(registry.where(F.col("recorded_at") > F.lit(as_of)), "load_registry")
    second = run_pipeline(wh, PIPELINE, on_error="quarantine")
    added = _clean(wh).where(F.col("inserted_at") == F.lit(second.started_at).cast("timestamp"))
    return added.select("dedup_key", "src", "measured_at_utc", "location_name", "parameter_code", "value_num",
                        "load_id", "raw_id")


def stale_aggregate_rows_job(spark, sf_dir):
    """Where the aggregate, refreshed after a first run, no longer matches the facts after a second one."""
    registry = registry_table(spark, sf_dir)
    wh = new_warehouse(spark, sf_dir, "wh-stale", registry_as_of(registry, STALE_SINCE))
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    refresh_daily_agg(wh)
    wh.append(registry.where(F.col("recorded_at") > F.lit(STALE_SINCE)), "load_registry")
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    now = daily_agg(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter"))
    return reports.stale_aggregate_rows(wh.read("mv_daily_agg"), now)


def archive_old_months_job(spark, sf_dir):
    """Facts in the archive and in the fact table, and samples in the aggregate, by month, after late loads came in."""
    registry = registry_table(spark, sf_dir)
    wh = new_warehouse(spark, sf_dir, "wh-archive", registry_as_of(registry, STALE_SINCE))
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    refresh_daily_agg(wh)
    archive_months(wh, ARCHIVED_BEFORE)
    wh.append(registry.where(F.col("recorded_at") > F.lit(STALE_SINCE)), "load_registry")
    run_pipeline(wh, PIPELINE, on_error="quarantine", refresh=True)
    return reports.facts_by_place(wh.read("fact_archive"), wh.read("fact_measurement"), wh.read("mv_daily_agg"))


def sequential_load_replay_job(spark, sf_dir):
    """Ok loads applied one run each, in the order they became ok: the final clean keys and their loads."""
    wh = new_warehouse(spark, sf_dir, "wh-replay", by_load=True)
    order = (current_load_status(wh.registry()).where(F.col("status") == "ok")
             .orderBy("recorded_at", "load_id").select("load_id"))
    for row in order.collect():
        run_pipeline(wh, PIPELINE, load_id=row["load_id"], on_error="quarantine")
    return _clean(wh).select("dedup_key", "load_id", "raw_id")


def concurrent_runs_job(spark, sf_dir):
    """Two runs over overlapping loads started at the same time; rows and distinct keys per table."""
    wh = new_warehouse(spark, sf_dir, "wh-concurrent")
    errors = []

    def run(load_id=None):
        try:
            run_pipeline(wh, PIPELINE, load_id=load_id, on_error="quarantine")
        except Exception as exc:  # reported below
            errors.append(exc)

    threads = [threading.Thread(target=run), threading.Thread(target=run, args=(biggest_load(spark, sf_dir),))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    identities = {"measurements_clean": ["dedup_key"], "dim_parameter": ["parameter_code"],
                  "dim_location": list(LOCATION_KEY), "dim_date": ["date_id"],
                  "fact_measurement": list(FACT_KEY)}
    frames = [wh.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                             F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
              for t, keys in identities.items()]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- aggregates and views

def daily_agg_job(spark, sf_dir):
    """Daily aggregate per station name and parameter code over all facts."""
    wh = built(spark, sf_dir)
    return _agg_out(daily_agg(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter")))


def rolling_day_mean_job(spark, sf_dir):
    """Running 24-hour mean per station name and parameter code over all facts."""
    wh = built(spark, sf_dir)
    return rolling_day_mean(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter"))


def refresh_daily_agg_full_job(spark, sf_dir):
    """The stored aggregate after a full refresh."""
    return _agg_out(built_refreshed(spark, sf_dir).read("mv_daily_agg"))


def refresh_daily_agg_months_job(spark, sf_dir):
    """A refresh of only the months the last ok load touched, after it was added."""
    wh = new_warehouse(spark, sf_dir, "wh-partial-refresh")
    ok = current_load_status(wh.registry()).where(F.col("status") == "ok")
    latest = ok.orderBy(F.col("recorded_at").desc(), F.col("load_id").desc()).first()
    if latest is None:
        return _agg_out(wh.read("mv_daily_agg"))
    last = latest["load_id"]
    before = ok.where(F.col("load_id") != F.lit(last)).select("load_id")
    run_pipeline(wh, PIPELINE, on_error="quarantine", loads=before)
    refresh_daily_agg(wh)
    result = run_pipeline(wh, PIPELINE, load_id=last, on_error="quarantine")
    months = result.fact_months
    refresh_daily_agg(wh, months)
    return _agg_out(wh.read("mv_daily_agg", months))


def daily_agg_range_job(spark, sf_dir):
    """Stored aggregate rows of a date range and one parameter, reading only their months."""
    from airstack.plans.views import daily_agg_range
    wh = built_refreshed(spark, sf_dir)
    return _agg_out(daily_agg_range(wh, DASHBOARD_FIRST, DASHBOARD_LAST, DASHBOARD_PARAMETER))


def bi_fact_view_job(spark, sf_dir):
    """The flat BI view over all facts."""
    return star_view(built(spark, sf_dir))


def scan_time_range_job(spark, sf_dir):
    """Facts of one parameter in a time slice, reading only overlapping months."""
    wh = built(spark, sf_dir)
    return scan_time_range(wh, RANGE_START, RANGE_END, parameter_code=RANGE_PARAMETER)


def station_time_series_job(spark, sf_dir):
    """All readings of one station name and parameter in a window, through the BI view."""
    from airstack.plans.views import station_series
    wh = built(spark, sf_dir)
    return station_series(wh, SERIES_STATION, SERIES_PARAMETER, SERIES_START, SERIES_END)


def facts_per_load_job(spark, sf_dir):
    """Facts, time span and months per load."""
    return reports.facts_per_load(built(spark, sf_dir).read("fact_measurement"))


def months_touched_per_load_job(spark, sf_dir):
    """Clean rows per load and month."""
    return reports.months_per_load(_clean(built(spark, sf_dir)))


def unplaced_readings_job(spark, sf_dir):
    """Clean rows without a station name per source and parameter."""
    return reports.unplaced_readings(_clean(built(spark, sf_dir)))


def late_measurements_job(spark, sf_dir):
    """Per load, readings landed more than a week after they were measured."""
    return reports.late_measurements(_clean(built(spark, sf_dir)), LATE_DAYS)


def station_month_coverage_job(spark, sf_dir):
    """Per station name, parameter and month: share of the month's days with readings."""
    wh = built(spark, sf_dir)
    return reports.station_month_coverage(wh.read("fact_measurement"), wh.read("dim_location"),
                                          wh.read("dim_parameter"))


def suspect_values_job(spark, sf_dir):
    """Per source and parameter: clean readings that are NaN, infinite or negative."""
    return reports.suspect_values(_clean(built(spark, sf_dir)))


def moved_stations_job(spark, sf_dir):
    """Stations with more than one position in the location dimension."""
    return reports.moved_stations(built(spark, sf_dir).read("dim_location"))


def nearby_locations_job(spark, sf_dir):
    """Pairs of location members that lie close together and may be one station."""
    return nearby_locations(built(spark, sf_dir).read("dim_location"), NEARBY_METRES)


def stuck_sensors_job(spark, sf_dir):
    """Stretches in which a station reports one unchanged value again and again."""
    wh = built(spark, sf_dir)
    return stuck_sensors(wh.read("fact_measurement"), wh.read("dim_location"), wh.read("dim_parameter"), STUCK_TIMES)


def parameter_unit_conflicts_job(spark, sf_dir):
    """Parameter codes reported in more than one unit."""
    wh = built(spark, sf_dir)
    return reports.parameter_unit_conflicts(_clean(wh), wh.read("dim_parameter"))


def check_fact_references_job(spark, sf_dir):
    """Facts missing a dimension member, and step rows missing their run."""
    wh = built(spark, sf_dir)
    facts = wh.read("fact_measurement")
    events = wh.read("run_events")
    frames = [check_references(facts, "fact_measurement", "fact_dedup_key", wh.read("dim_date"), "dim_date",
                               ["date_id"]),
              check_references(facts, "fact_measurement", "fact_dedup_key", wh.read("dim_location"),
                               "dim_location", ["location_sk"]),
              check_references(facts, "fact_measurement", "fact_dedup_key", wh.read("dim_parameter"),
                               "dim_parameter", ["parameter_sk"]),
              check_references(task_log(events), "etl_task_log", "task_id", run_log(events), "etl_run",
                               ["run_id"])]
    return reduce(DataFrame.unionByName, frames)


def check_table_keys_job(spark, sf_dir):
    """Key values held by more than one row, over every warehouse table, after a rerun and a refresh."""
    wh = _shared(spark, sf_dir, "rerun")["wh"]
    frames = [check_keys(_clean(wh), "measurements_clean", ["dedup_key"]),
              check_keys(wh.read("dim_date"), "dim_date", ["date_id"]),
              check_keys(wh.read("dim_parameter"), "dim_parameter", ["parameter_code"]),
              check_keys(wh.read("dim_parameter"), "dim_parameter.parameter_sk", ["parameter_sk"]),
              check_keys(wh.read("dim_location"), "dim_location", list(LOCATION_KEY)),
              check_keys(wh.read("dim_location"), "dim_location.location_sk", ["location_sk"]),
              check_keys(wh.read("fact_measurement"), "fact_measurement", list(FACT_KEY)),
              check_keys(wh.read("mv_daily_agg"), "mv_daily_agg", ["date_id", "location_name", "parameter_code"])]
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- run logs

def run_log_fold_job(spark, sf_dir):
    """One row per run folded from run events."""
    return run_log(events_table(spark, sf_dir))


def task_log_fold_job(spark, sf_dir):
    """One row per run and step folded from step events."""
    return task_log(events_table(spark, sf_dir)).drop("task_id")


def run_summary_by_name_job(spark, sf_dir):
    """Runs per pipeline name by final status, rows added and last finish."""
    return run_summary(run_log(events_table(spark, sf_dir)))


# ---------------------------------------------------------------- streaming

def _stream(spark, sf_dir, name: str, refresh: bool = False, drills: dict | None = None) -> Warehouse:
    """Run the registry stream over a replay of the input registry, then catch up late rows.

    ``drills`` maps a batch id to a stop: ``"before"`` stops the stream before
    the batch runs, ``"after_clean"`` stops it after the batch's clean rows are
    written.  After each stop the stream restarts from the same checkpoint.
    """
    work = new_work_dir(spark, name)
    wh = Warehouse(spark, f"{work}/warehouse", [f"{sf_dir.rstrip('/')}/measurements_raw.parquet"])
    replay_registry(registry_table(spark, sf_dir), f"{work}/registry_feed", bucket="month")
    checkpoint = f"{work}/checkpoint"
    pending = dict(drills or {})
    state = {"batch": None, "stopped": False}

    def before(batch_id):
        state["batch"] = batch_id
        if pending.get(batch_id) == "before":
            del pending[batch_id]
            state["stopped"] = True
            raise _Crash(f"stopped before batch {batch_id}")

    def after_write(table):
        batch_id = state["batch"]
        if table == "measurements_clean" and pending.get(batch_id) == "after_clean":
            del pending[batch_id]
            state["stopped"] = True
            raise _Crash(f"stopped inside batch {batch_id}")

    while True:
        query = stream_pipeline(wh, f"{work}/registry_feed/batch_*", checkpoint, PIPELINE, "quarantine", refresh,
                                before_batch=before, after_write=after_write)
        try:
            query.awaitTermination()
            break
        except Exception:
            if not state["stopped"]:
                raise
            state["stopped"] = False
    catch_up_late_rows(wh, PIPELINE, "quarantine", refresh)
    return wh


def stream_ok_loads_job(spark, sf_dir):
    """Facts after streaming the registry and catching up late rows."""
    return _fact_result(_stream(spark, sf_dir, "stream"))


def stream_restart_from_checkpoint_job(spark, sf_dir):
    """Facts after a registry stream stopped before one batch and inside another, restarted each time."""
    wh = _stream(spark, sf_dir, "stream-restart", drills={1: "before", 3: "after_clean"})
    return _fact_result(wh)


def stream_with_refresh_job(spark, sf_dir):
    """The stored aggregate after a registry stream that refreshes the months each batch touched."""
    return _agg_out(_stream(spark, sf_dir, "stream-refresh", refresh=True).read("mv_daily_agg"))


def saved_records_to_daily_agg_job(spark, sf_dir):
    """Saved files landed, registered, normalized, loaded and aggregated in an empty warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "wh-saved"))
    landing.land_saved_records(wh, saved_table(spark, sf_dir))
    run_pipeline(wh, PIPELINE, on_error="quarantine")
    refresh_daily_agg(wh)
    return _agg_out(wh.read("mv_daily_agg"))
