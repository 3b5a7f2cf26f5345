"""The end-to-end job: normalize raw payloads, then load the star schema, under one logged run.

Write order is clean rows, then the parameter, location and date
dimensions, then facts, and the star load reads the stored clean table (not
the batch), so a rerun after a crash between any two writes repairs the
warehouse: every write adds only rows whose identity is not stored yet.

Error modes:
    ``fail``        (default) any eligible invalid row fails the run before any data write
    ``quarantine``  invalid rows go to the error log, the rest loads, the run ends ``partial``

Every run appends events (run and step start and end, row counts, messages)
and error rows; these survive a failed run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.operators.aggregates import daily_agg
from airstack.operators.dims import (LOCATION_KEY, absent_rows, insert_if_absent, leave_out_stored, likely_matches,
                                     new_dates, new_locations, new_parameters)
from airstack.operators.facts import fact_rows
from airstack.operators.registry import gate_ok_loads, rows_of_loads
from airstack.operators.normalize import clean_batch, rejected_rows, typed_rows
from airstack.plans.warehouse import Warehouse
from airstack.session import shared_dir, use_utc

NORMALIZE = "normalize_from_raw"
LOAD_STAR = "load_star_from_clean"
STAR_TABLES = ("dim_parameter", "dim_location", "dim_date", "fact_measurement")


class RejectedRowsError(RuntimeError):
    """Raised in ``fail`` mode when eligible rows do not pass validation."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class NormalizeResult:
    added: int
    rejected: int
    eligible: int
    months: list[int]


@dataclass
class StarResult:
    added: dict[str, int]
    fact_months: list[int]


@dataclass
class RunResult:
    run_id: str
    status: str
    steps: list[tuple[str, int]] = field(default_factory=list)
    fact_months: list[int] = field(default_factory=list)
    rejected: int = 0
    started_at: dt.datetime | None = None
    star_added: dict[str, int] = field(default_factory=dict)


def _context(load_id: str | None) -> F.Column:
    return F.to_json(F.struct(F.lit(load_id).cast("string").alias("load_id")), {"ignoreNullFields": "false"})


def _max_error_id(wh: Warehouse) -> int:
    value = wh.read("error_log").agg(F.max("error_id")).first()[0]
    return int(value or 0)


def log_errors(wh: Warehouse, rows: DataFrame, run_id: str | None, task: str | None, phase: str, now,
               context: F.Column | None = None) -> int:
    """Append error rows (``raw_id``, ``message``, optional ``context`` columns); returns rows written.

    Ids continue after the largest stored id.  The rows come straight from a
    scan without a shuffle, so a retried task numbers its rows the same way.
    """
    base = _max_error_id(wh)
    ctx = F.col("context") if "context" in rows.columns else (context if context is not None else _context(None))
    out = rows.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("error_id"),
        F.lit(run_id).cast("string").alias("run_id"), F.lit(task).cast("string").alias("task_name"),
        F.lit(now).cast("timestamp").alias("occurred_at"), F.lit(phase).alias("phase"), ctx.alias("context"),
        F.col("message"), F.col("detail") if "detail" in rows.columns else F.lit(None).cast("string").alias("detail"),
        F.col("raw_id").cast("long") if "raw_id" in rows.columns else F.lit(None).cast("long").alias("raw_id"))
    return wh.append(out, "error_log")["rows"]


def eligible_raw(wh: Warehouse, load_id: str | None = None, loads: DataFrame | None = None) -> DataFrame:
    """Raw rows a run reads: one load whatever its status, a given set of loads, or all ok loads."""
    raw = wh.raw()
    if load_id is not None:
        return raw.where(F.col("load_id") == F.lit(load_id))
    if loads is not None:
        return rows_of_loads(raw, loads)
    return gate_ok_loads(raw, wh.registry())


def normalize(wh: Warehouse, run_id: str | None = None, load_id: str | None = None, on_error: str = "fail",
              now=None, loads: DataFrame | None = None) -> NormalizeResult:
    """Normalize eligible raw rows into the clean table; returns rows added.

    One validation pass counts invalid rows and collects the months of the
    valid ones (a bounded list).  Rejected rows are logged; in ``fail`` mode
    they stop the run before the clean table is touched.  New rows are found
    by an anti join against only those months of the stored clean table.
    """
    now = now or utc_now()
    # Parsed once: the validation pass, the error log and the clean write all read these rows.
    parsed = typed_rows(eligible_raw(wh, load_id, loads), drop_incomplete=False).drop("payload", "date_utc", "lat", "lon", "value")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _normalize_typed(wh, parsed.where(F.col("kept")), run_id, on_error, now, load_id is None and loads is None)
    finally:
        parsed.unpersist()


def _normalize_typed(wh: Warehouse, typed: DataFrame, run_id, on_error: str, now, all_loads: bool) -> NormalizeResult:
    stats = typed.agg(F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
                      F.count(F.lit(1)).alias("eligible"),
                      F.collect_set(F.when(F.col("reason").isNull(), F.col("month_id"))).alias("months")).first()
    rejected, months = int(stats["rejected"]), sorted(int(m) for m in stats["months"])
    if rejected:
        errors = rejected_rows(typed).select("raw_id", F.col("reason").alias("message"),
                                             _context_col().alias("context"))
        log_errors(wh, errors, run_id, NORMALIZE, "transform", now)
        if on_error == "fail":
            raise RejectedRowsError(f"{rejected} eligible rows failed validation")
    stored = wh.read("measurements_clean", months).select("dedup_key")
    valid, valid_rows = typed.where(F.col("reason").isNull()), int(stats["eligible"]) - rejected
    # The parsed rows are at hand, so their keys cost no further scan.
    stored = likely_matches(stored, valid, "dedup_key", valid_rows)
    # A run over all loads finds most of its readings stored, unless it is the first.
    if all_loads:
        valid, sure = absent_rows(valid, stored, "dedup_key", valid_rows, "load_id")
        stored = stored.where(F.lit(False)) if sure else stored
    # A key has one month.  The batch is already divided by key, so only stored keys are shuffled, all as the bytes that their text stands for.
    batch = clean_batch(valid.withColumn("dedup_key", F.unhex("dedup_key")))
    fresh = insert_if_absent(batch, stored.select(F.unhex("dedup_key").alias("dedup_key")), ["dedup_key"])
    fresh = fresh.withColumn("dedup_key", F.lower(F.hex("dedup_key")))
    added = wh.append(fresh.withColumn("inserted_at", F.lit(now).cast("timestamp")), "measurements_clean")["rows"]
    return NormalizeResult(added, rejected, int(stats["eligible"]), months)


def _context_col() -> F.Column:
    return F.to_json(F.struct(F.col("load_id")), {"ignoreNullFields": "false"})


def series_in(clean: DataFrame) -> DataFrame:
    """One row per location, parameter and month, with its earliest landed unit, its first and last time and its size.

    The rows are kept in the shared checkpoint folder, as several steps read them.
    """
    shared_dir(clean.sparkSession)
    return (clean.groupBy(*LOCATION_KEY, "parameter_code", "month_id")
            .agg(F.min(F.struct("loaded_at", "raw_id", "unit")).alias("landed"),
                 F.min("measured_at_utc").alias("first_at"), F.max("measured_at_utc").alias("last_at"), F.count("*").alias("rows"))
            .select(*LOCATION_KEY, "parameter_code", "month_id", "landed.*", "first_at", "last_at", "rows").checkpoint())


def load_star(wh: Warehouse, load_id: str | None = None, months: list[int] | None = None,
              after_write: Callable[[str], None] | None = None) -> StarResult:
    """Load dimensions, then facts, from the stored clean rows in scope; returns rows added per table.

    Scope is every clean row, or those of one load (``months`` may narrow the
    scan to the months that load's rows fall in).  Dimensions are re-read
    after being written, facts are anti-joined against the touched months
    only, and the months of added facts are returned for a refresh.
    """
    spark = wh.spark
    notify = after_write or (lambda name: None)
    clean = wh.read("measurements_clean", months)
    if load_id is not None:
        clean = clean.where(F.col("load_id") == F.lit(load_id))
    added = {}
    # One pass over the clean rows gives all that the dimensions need.
    series = series_in(clean)
    added["dim_parameter"] = wh.append(new_parameters(series, wh.read("dim_parameter")), "dim_parameter")["rows"]
    notify("dim_parameter")
    added["dim_location"] = wh.append(new_locations(series, wh.read("dim_location")), "dim_location")["rows"]
    notify("dim_location")
    scope = series.agg(F.to_date(F.min("first_at")).alias("min_date"), F.to_date(F.max("last_at")).alias("max_date"),
                       F.collect_set("month_id").alias("months"),
                       F.sum(F.when(F.col("location_name").isNotNull(), F.col("rows"))).alias("placed")).first()
    added["dim_date"] = wh.append(new_dates(spark, scope["min_date"], scope["max_date"], wh.read("dim_date")),
                                  "dim_date")["rows"]
    notify("dim_date")
    scope_months = sorted(int(m) for m in scope["months"])
    # Archived readings are stored too.
    stored = wh.read("fact_measurement", scope_months).unionByName(wh.read("fact_archive", scope_months))
    # Readings without a station name never become facts.  A key stands for one clean row, so stored ones drop out before any member is looked up.
    placed = clean.where(F.col("location_name").isNotNull())
    fresh = leave_out_stored(placed, stored.select(F.col("fact_dedup_key").alias("dedup_key")), "dedup_key", int(scope["placed"] or 0), "load_id")
    facts = fact_rows(fresh, wh.read("dim_location"), wh.read("dim_parameter"))
    written = wh.append(facts, "fact_measurement", [F.collect_set("month_id").alias("months")])
    added["fact_measurement"] = written["rows"]
    notify("fact_measurement")
    return StarResult(added, sorted(int(m) for m in written["months"]))


def all_facts(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """The facts of the fact table and of the archive, each once, also while an archiving that was stopped holds some in both."""
    live, archive = wh.read("fact_measurement", months), wh.read("fact_archive", months)
    archived = sorted(wh.month_files("fact_archive"))
    if not archived:
        return live
    # Late readings of archived months are few, so the archive's keys aren't shuffled for them.
    late = live.where(F.col("month_id").isin(archived))
    moved = likely_matches(archive, late, "fact_dedup_key", late.count())
    late = insert_if_absent(late, moved, ["month_id", "fact_dedup_key"])
    return live.where(~F.col("month_id").isin(archived)).unionByName(late).unionByName(archive)


def fact_versions(wh: Warehouse) -> dict[int, str]:
    """For each month with facts, a text that changes whenever they do, in the fact table or in the archive."""
    live, archive = wh.month_versions("fact_measurement"), wh.month_versions("fact_archive")
    return live | {month: f"{live.get(month)} {version}" for month, version in archive.items()}


def stale_months(wh: Warehouse) -> list[int]:
    """Months whose facts changed since the stored daily aggregate was computed from them.

    The versions of the month folders tell, so no fact is read.  This also finds months that a run
    stopped before its refresh left behind, and facts replaced by as many others.
    """
    covered = wh.read("refreshed_months").groupBy("month_id").agg(F.max_by("facts_version", "refreshed_at").alias("version"))
    covered = {r["month_id"]: r["version"] for r in covered.collect()}
    now = fact_versions(wh)
    return sorted(month for month in covered.keys() | now.keys() if covered.get(month) != now.get(month))


def refresh_daily_agg(wh: Warehouse, months: list[int] | None = None) -> dict:
    """Recompute the stored daily aggregate from current facts, for given months or all.

    Archived facts count like the others.  Stored rows that no longer have facts disappear.  A refresh of some months
    leaves the others as they are.
    """
    versions = fact_versions(wh)
    agg = daily_agg(all_facts(wh, months), wh.read("dim_location"), wh.read("dim_parameter"))
    done = wh.replace(agg, "mv_daily_agg") if months is None else wh.replace_months(agg, "mv_daily_agg", months)
    # Noted last: a refresh that was stopped is due again.
    wh.append_rows([(month, versions.get(month), utc_now()) for month in (versions if months is None else months)], "refreshed_months")
    return done


def _event(run_id, pipeline, task, at, status, rows_in=0, rows_out=0, msg=None):
    return (run_id, pipeline, task, at, status, int(rows_in), int(rows_out), msg)


def run_pipeline(wh: Warehouse, pipeline: str, load_id: str | None = None, on_error: str = "fail",
                 refresh: bool = False, clock: Callable[[], dt.datetime] = utc_now,
                 loads: DataFrame | None = None,
                 after_write: Callable[[str], None] | None = None) -> RunResult:
    """Run normalize then the star load under one run id; optionally refresh touched months.

    Returns the run with its two steps, ``normalize_from_raw`` and
    ``load_star_from_clean``, and the rows each added.  ``after_write`` is
    called with a table name after each data write (for recovery drills and
    progress reporting).  On any error the failing step and the run are
    logged (phase ``transform``, ``load`` or ``overall``, with the load id as
    JSON context), the run is marked failed and the error is re-raised.
    """
    use_utc(wh.spark)
    with wh.writer_lock():
        return _run_locked(wh, pipeline, load_id, on_error, refresh, clock, loads, after_write)


@contextmanager
def logged_step(wh: Warehouse, pipeline: str, step: str, load_id: str | None = None, clock: Callable[[], dt.datetime] = utc_now) -> Iterator[dict]:
    """A run of one step under the writer lock, recorded in the run log; it may set ``rows_in``, ``rows_out`` and ``msg``."""
    use_utc(wh.spark)
    with wh.writer_lock():
        run_id, started, found = str(uuid.uuid4()), clock(), {}
        wh.append_rows([_event(run_id, pipeline, name, started, "running") for name in (None, step)], "run_events")
        try:
            yield found
        except Exception as error:
            log_failure(wh, run_id, pipeline, step, "load", load_id, error, clock())
            raise
        ended = clock()
        wh.append_rows([_event(run_id, pipeline, step, ended, "ok", **found), _event(run_id, pipeline, None, ended, "ok", msg="done")], "run_events")


def log_failure(wh: Warehouse, run_id: str, pipeline: str, step: str, phase: str, load_id: str | None, error: Exception, at,
                step_events: list[tuple] | None = None) -> None:
    """Record a failed step and its run in the error log and in the run's events."""
    message = f"{type(error).__name__}: {error}"
    row = wh.spark.range(1).select(F.lit(message).alias("message"))
    log_errors(wh, row, run_id, step, phase, at, _context(load_id))
    log_errors(wh, row, run_id, None, "overall", at, _context(load_id))
    wh.append_rows([*(step_events or []), _event(run_id, pipeline, step, at, "failed", 0, 0, message),
                    _event(run_id, pipeline, None, at, "failed", 0, 0, message)], "run_events")


def _run_locked(wh, pipeline, load_id, on_error, refresh, clock, loads, after_write) -> RunResult:
    run_id = str(uuid.uuid4())
    notify = after_write or (lambda name: None)
    start = clock()
    wh.append_rows([_event(run_id, pipeline, None, start, "running"),
                    _event(run_id, pipeline, NORMALIZE, start, "running")], "run_events")
    step, phase = NORMALIZE, "transform"
    step_events: list[tuple] = []
    try:
        norm = normalize(wh, run_id, load_id, on_error, start, loads)
        notify("measurements_clean")
        t1 = clock()
        step_events = [_event(run_id, pipeline, NORMALIZE, t1, "ok", norm.eligible, norm.added, str(norm.added)),
                       _event(run_id, pipeline, LOAD_STAR, t1, "running")]
        step, phase = LOAD_STAR, "load"
        scope = norm.months if (load_id is not None or loads is not None) else None
        star = load_star(wh, load_id if loads is None else None, scope, notify) if loads is None else \
            _load_star_loads(wh, loads, scope, notify)
        if refresh and (stale := stale_months(wh)):
            refresh_daily_agg(wh, stale)
        facts = star.added["fact_measurement"]
        status = "partial" if norm.rejected else "ok"
        t2 = clock()
        wh.append_rows(step_events + [_event(run_id, pipeline, LOAD_STAR, t2, "ok", 0, facts, str(facts)),
                                      _event(run_id, pipeline, None, t2, status, 0, 0, "done")], "run_events")
        return RunResult(run_id, status, [(NORMALIZE, norm.added), (LOAD_STAR, facts)], star.fact_months,
                         norm.rejected, start, star.added)
    except Exception as exc:
        log_failure(wh, run_id, pipeline, step, phase, load_id, exc, clock(), step_events)
        raise


def _load_star_loads(wh: Warehouse, loads: DataFrame, months, notify) -> StarResult:
    """Star load of the clean rows of a set of loads (used by the registry stream)."""
    view = _ScopedWarehouse(wh, loads)
    return load_star(view, None, months, notify)


class _ScopedWarehouse(Warehouse):
    """A warehouse view whose clean table is limited to a set of loads."""

    def __init__(self, wh: Warehouse, loads: DataFrame):
        super().__init__(wh.spark, wh.root, wh.raw_sources, wh.registry_sources)
        self._loads = loads

    def read(self, table, months=None):
        df = super().read(table, months)
        return rows_of_loads(df, self._loads) if table == "measurements_clean" else df
