"""The load registry: versions of each load's entry, folded to its current state.

The latest version (greatest ``recorded_at``) is a load's current state; exact
repeated versions are copies.  Only rows of loads currently ``ok`` are read by
the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REGISTRY_COLUMNS = ("load_id", "src", "src_ref", "status", "started_at", "finished_at", "rows_ingested",
                    "checksum", "recorded_at")
OK = "ok"


def registry_as_of(registry: DataFrame, as_of) -> DataFrame:
    """The registry as it was at ``as_of``: versions recorded at or before it."""
    return registry.where(F.col("recorded_at") <= F.lit(as_of).cast("timestamp"))


def current_load_status(registry: DataFrame) -> DataFrame:
    """One row per load: the columns of its latest version.

    A partial aggregate per load (``max_by`` on ``recorded_at``) runs before the
    shuffle, so a load with many versions costs one row per task.
    """
    cols = [c for c in REGISTRY_COLUMNS if c != "load_id"]
    latest = F.max_by(F.struct(*cols), F.col("recorded_at")).alias("v")
    return registry.groupBy("load_id").agg(latest).select("load_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def current_status(registry: DataFrame) -> DataFrame:
    """(load_id, status) of each load's latest version; reads only three registry columns."""
    return registry.groupBy("load_id").agg(F.max_by("status", "recorded_at").alias("status"))


def ok_loads(registry: DataFrame) -> DataFrame:
    """Ids of loads whose current status is exactly ``ok``."""
    return current_status(registry).where(F.col("status") == OK).select("load_id")


def rows_of_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The rows that belong to one of the given loads.

    Only the ids of the loads are sent to the tasks, some 80 bytes each, so no
    row is shuffled, whatever the planner expects of the list.
    """
    return rows.join(F.broadcast(loads.select("load_id").distinct()), "load_id", "left_semi").select(*rows.columns)


def gate_ok_loads(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw rows of loads currently ``ok``; other loads wait."""
    return rows_of_loads(raw, ok_loads(registry))


def _raw_per_load(raw: DataFrame) -> DataFrame:
    return raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("raw_rows"),
                                      F.min("loaded_at").alias("first_loaded_at"),
                                      F.max("loaded_at").alias("last_loaded_at"),
                                      F.min("src").alias("src"))


def pending_loads(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed loads not read yet: current status not ``ok``, or never registered."""
    status = current_status(registry)
    per_load = _raw_per_load(raw)
    return (per_load.join(status, "load_id", "left")
            .where(F.col("status").isNull() | (F.col("status") != OK))
            .select("load_id", "status", "raw_rows", "first_loaded_at", "last_loaded_at"))


def late_landed_rows(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per ok load, rows landed after the load was closed."""
    closed = (current_load_status(registry)
              .where((F.col("status") == OK) & F.col("finished_at").isNotNull())
              .select("load_id", "finished_at"))
    late = raw.select("load_id", "loaded_at").join(closed, "load_id")
    return (late.where(F.col("loaded_at") > F.col("finished_at"))
            .groupBy("load_id").agg(F.count(F.lit(1)).alias("late_rows"),
                                    F.max("loaded_at").alias("last_loaded_at")))


def load_reconciliation(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per ok load, reported ``rows_ingested`` against rows actually landed."""
    ok = current_load_status(registry).where(F.col("status") == OK).select("load_id", "src", "rows_ingested")
    counts = raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    return (ok.join(counts, "load_id", "left")
            .select("load_id", "src", "rows_ingested",
                    F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"))
            .withColumn("difference", F.col("raw_rows") - F.col("rows_ingested")))


def registry_versions(loads: DataFrame, status: str, recorded_at: Column, finished: bool) -> DataFrame:
    """Registry versions for ``loads`` (load_id, src, src_ref, started_at, finished_at, rows_ingested)."""
    return loads.select(
        "load_id", "src", F.col("src_ref").cast("string"), F.lit(status).alias("status"), "started_at",
        (F.col("finished_at") if finished else F.lit(None)).cast("timestamp").alias("finished_at"),
        (F.col("rows_ingested") if finished else F.lit(0)).cast("long").alias("rows_ingested"),
        F.col("checksum").cast("string"), recorded_at.cast("timestamp").alias("recorded_at"))


def unregistered_loads(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Loads landed without any registry version, with what closing them as ok needs."""
    per_load = _raw_per_load(raw)
    return (per_load.join(registry.select("load_id").distinct(), "load_id", "left_anti")
            .select("load_id", "src", F.lit(None).cast("string").alias("src_ref"),
                    F.col("first_loaded_at").alias("started_at"), F.col("last_loaded_at").alias("finished_at"),
                    F.col("raw_rows").alias("rows_ingested"), F.lit(None).cast("string").alias("checksum")))
