"""Taking back a load that was found to be bad."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F

from airstack.operators.dims import insert_if_absent
from airstack.operators.normalize import clean_batch, typed_rows
from airstack.operators.registry import current_load_status, gate_ok_loads
from airstack.plans.pipeline import load_star, logged_step, refresh_daily_agg, utc_now
from airstack.plans.warehouse import Warehouse
from airstack.session import shared_dir

STEP = "withdraw_load"
FAILED = "failed"


def withdraw_load(wh: Warehouse, load_id: str, pipeline: str = STEP, clock=utc_now,
                  after_write: Callable[[str], None] | None = None) -> dict[str, int]:
    """Remove what a load contributed, let other loads' copies of its readings take over, and refresh the aggregate.

    The load's status becomes ``failed``, so later runs pass it over.  Its clean rows and
    facts go.  Where another ok load holds a valid copy of a reading, the copy landed first takes over.
    Raw rows and dimension members stay.  Only months that the load's readings lie in are written.

    All steps follow from the load's raw rows and look at what is stored, so
    a withdrawal that was stopped anywhere is completed by the next call, and one more call changes nothing.
    Returns the numbers of clean rows and of facts that took over.
    """
    with logged_step(wh, pipeline, STEP, load_id, clock) as found:
        clean, facts = _withdraw_locked(wh, load_id, clock, after_write or (lambda name: None))
        found.update(rows_in=clean, rows_out=facts, msg=load_id)
        return {"measurements_clean": clean, "fact_measurement": facts}


def _withdraw_locked(wh: Warehouse, load_id: str, clock, notify: Callable[[str], None]) -> tuple[int, int]:
    entry = current_load_status(wh.registry().where(F.col("load_id") == load_id))
    # Later than the version that it replaces, whatever the clocks of the two say.
    recorded = F.greatest(F.lit(clock()).cast("timestamp"), F.col("recorded_at") + F.expr("interval 1 microsecond"))
    wh.append(entry.where(F.col("status") != FAILED).withColumn("status", F.lit(FAILED)).withColumn("recorded_at", recorded), "load_registry")
    notify("load_registry")

    shared_dir(wh.spark)
    raw = wh.raw()
    bad = typed_rows(raw.where(F.col("load_id") == load_id)).where("reason is null")
    bad = bad.groupBy("dedup_key", "month_id", "src").count().drop("count").checkpoint()
    months = sorted(r["month_id"] for r in bad.select("month_id").distinct().collect())
    feeds = [r["src"] for r in bad.select("src").distinct().collect()]

    _drop_rows(wh, "measurements_clean", load_id, months)
    notify("measurements_clean without the load")
    # A reading's feed is part of its identity, so only loads of the same feeds can hold copies.
    copies = typed_rows(gate_ok_loads(raw.where(F.col("src").isin(feeds)), wh.registry())).where("reason is null")
    copies = clean_batch(copies.join(bad.select("dedup_key"), "dedup_key", "left_semi"))
    fresh = insert_if_absent(copies, wh.read("measurements_clean", months), ["month_id", "dedup_key"])
    clean = wh.append(fresh.withColumn("inserted_at", F.lit(clock()).cast("timestamp")), "measurements_clean")["rows"]
    notify("measurements_clean")

    for table in ("fact_measurement", "fact_archive"):
        _drop_rows(wh, table, load_id, months)
    notify("fact_measurement without the load")
    facts = load_star(wh, None, months, notify).added["fact_measurement"]
    if months:
        refresh_daily_agg(wh, months)
    notify("mv_daily_agg")
    return clean, facts


def _drop_rows(wh: Warehouse, table: str, load_id: str, months: list[int]) -> None:
    """Write the months that hold rows of the load anew, without them."""
    stored = wh.read(table, months)
    held = [r["month_id"] for r in stored.where(F.col("load_id") == load_id).select("month_id").distinct().collect()]
    if held:
        wh.replace_months(wh.read(table, held).where(~F.col("load_id").eqNullSafe(F.lit(load_id))), table, held)
