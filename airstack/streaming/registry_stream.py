"""Follow the load registry as a stream and run the end-to-end job per load that turns ok.

The registry is read with Structured Streaming as a file stream of versions;
each micro-batch (``foreachBatch``) records its versions in the warehouse's
registry, folds the current status of every load it touched, and runs the
end-to-end job for the loads whose current status is now ``ok``, reading
only their raw rows.  There is no watermark: dedup spans all history, so the
state is the warehouse itself, a load that turns ok late is still processed,
and a replayed micro-batch adds nothing.  Restarting from the checkpoint
resumes after the last committed batch; a batch interrupted half-way is run
again and completes what it had not written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstack import schemas
from airstack.operators.registry import OK, current_load_status, late_landed_rows
from airstack.plans.pipeline import RunResult, run_pipeline
from airstack.plans.warehouse import Warehouse
from airstack.session import shared_dir


def record_versions(wh: Warehouse, versions: DataFrame) -> None:
    """Append registry versions not stored yet (a version is identified by load and recorded time)."""
    stored = wh.registry().select("load_id", "recorded_at")
    fresh = versions.join(stored, ["load_id", "recorded_at"], "left_anti").dropDuplicates(["load_id", "recorded_at"])
    wh.append(fresh, "load_registry")


def loads_turned_ok(wh: Warehouse, versions: DataFrame) -> DataFrame:
    """Loads with a version in ``versions`` whose current status, over all stored versions, is ok."""
    touched = versions.select("load_id").distinct()
    current = current_load_status(wh.registry().join(touched, "load_id", "left_semi"))
    return current.where(F.col("status") == OK).select("load_id")


def process_versions(wh: Warehouse, versions: DataFrame, pipeline: str, on_error: str,
                     refresh: bool, after_write: Callable[[str], None] | None = None) -> RunResult | None:
    """One micro-batch: store the versions, then run the job for loads now ok (None when there are none)."""
    record_versions(wh, versions)
    shared_dir(wh.spark)
    loads = loads_turned_ok(wh, versions).checkpoint()
    if loads.isEmpty():
        return None
    return run_pipeline(wh, pipeline, on_error=on_error, refresh=refresh, loads=loads, after_write=after_write)


def catch_up_late_rows(wh: Warehouse, pipeline: str = "aq_hourly", on_error: str = "quarantine",
                       refresh: bool = False) -> RunResult | None:
    """Run the job for ok loads that received rows after they were closed (None when there are none).

    A stream processes a load when it turns ok; rows landed later are only
    read by this pass, which reads just those loads and adds only keys not
    stored yet.  A load that was caught up comes again only when more rows land.
    """
    shared_dir(wh.spark)
    late = late_landed_rows(wh.raw(), wh.registry())
    # Fixed now: the run and the record of it are about the same rows.
    late = late.join(wh.read("caught_up_loads"), late.columns, "left_anti").checkpoint()
    if late.isEmpty():
        return None
    result = run_pipeline(wh, pipeline, on_error=on_error, refresh=refresh, loads=late)
    wh.append(late, "caught_up_loads")
    return result


def stream_pipeline(wh: Warehouse, registry_path: str, checkpoint: str, pipeline: str = "aq_hourly",
                    on_error: str = "quarantine", refresh: bool = False, files_per_batch: int | None = 1,
                    available_now: bool = True,
                    before_batch: Callable[[int], None] | None = None,
                    after_write: Callable[[str], None] | None = None) -> StreamingQuery:
    """Start the registry stream; returns the running query (``awaitTermination`` to wait).

    ``registry_path`` is a folder where registry version files arrive;
    ``files_per_batch`` bounds a micro-batch.  ``before_batch`` is called with
    each batch id before the batch runs and ``after_write`` with each table
    written by a batch (monitoring, recovery drills).
    """
    reader = wh.spark.readStream.schema(schemas.LOAD_REGISTRY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    versions = reader.parquet(registry_path)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        process_versions(wh, batch, pipeline, on_error, refresh, after_write)

    writer = versions.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def replay_registry(registry: DataFrame, folder: str, bucket: str = "week") -> list[str]:
    """Write registry versions into ``folder`` as one file per time bucket, in ``recorded_at`` order.

    Used to backfill a stream from a stored registry: files are written one
    after another so their modification times follow the versions' order.
    Returns the written paths.
    """
    keyed = registry.withColumn("_bucket", F.date_trunc(bucket, "recorded_at"))
    buckets = [r["_bucket"] for r in keyed.select("_bucket").distinct().orderBy("_bucket").collect()]
    paths = []
    for i, b in enumerate(buckets):
        path = f"{folder.rstrip('/')}/batch_{i:05d}"
        (keyed.where(F.col("_bucket") == F.lit(b)).drop("_bucket").coalesce(1)
         .write.mode("overwrite").parquet(path))
        paths.append(path)
    return paths
