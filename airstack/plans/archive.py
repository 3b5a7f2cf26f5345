"""Moving the facts of old months out of the fact table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F

from airstack.operators.dims import insert_if_absent
from airstack.plans.pipeline import fact_versions, logged_step, stale_months, utc_now
from airstack.plans.warehouse import Warehouse

STEP = "archive_months"


def archive_months(wh: Warehouse, before: int, pipeline: str = STEP, after_write: Callable[[str], None] | None = None) -> dict[int, int]:
    """Move all facts of months before ``before`` (yyyyMM) to the archive, unchanged; returns how many moved, by month.

    The daily aggregate covers the archive as well and stays as fresh as it was.  Later
    runs don't load archived readings again.  New late readings of archived
    months go to the fact table, until archiving is repeated.

    Facts are stored in the archive first and leave the fact table then.  If it is stopped in
    between, some are in both places, where the aggregate counts them once; the next call
    completes the move.
    """
    notify = after_write or (lambda name: None)
    with logged_step(wh, pipeline, STEP) as found:
        stale = set(stale_months(wh))
        old = F.col("month_id") < before
        moving = {r["month_id"]: r["count"] for r in wh.read("fact_measurement").where(old).groupBy("month_id").count().collect()}
        months = sorted(moving)
        if months:
            facts = wh.read("fact_measurement", months)
            wh.append(insert_if_absent(facts, wh.read("fact_archive", months), ["month_id", "fact_dedup_key"]), "fact_archive")
            notify("fact_archive")
            wh.replace_months(facts.limit(0), "fact_measurement", months)
            notify("fact_measurement")
            versions = fact_versions(wh)
            wh.append_rows([(month, versions[month], utc_now()) for month in months if month not in stale], "refreshed_months")
        found.update(rows_out=sum(moving.values()), msg=f"months before {before}")
    return moving
