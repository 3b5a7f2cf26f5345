"""Run and step logs folded from append-only run events.

A run or step is never updated in place; its row is the fold of its events:
first event time, status of the latest event (ties ordered running < ok <
partial < failed), summed row counts and messages appended in event order.
The per-run message list is bounded by the events of one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.functions.messages import fold_messages

# Tie order of statuses recorded at the same instant.
STATUS_ORDER = ("running", "ok", "partial", "failed")


def _status_rank():
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(F.col("status") == s, F.lit(i)).otherwise(rank)
    return rank


def _fold(events: DataFrame, keys: list[str]) -> DataFrame:
    ordered = events.withColumn("_rank", _status_rank())
    order = F.struct(F.col("event_at"), F.col("_rank"), F.col("msg"))
    latest = F.max_by(F.struct("status", "event_at"), order)
    folded = ordered.groupBy(*keys).agg(
        F.min("pipeline_name").alias("pipeline_name"),
        F.min("event_at").alias("started_at"),
        latest.alias("_last"),
        F.sum("rows_in").cast("long").alias("rows_in"),
        F.sum("rows_out").cast("long").alias("rows_out"),
        F.array_sort(F.collect_list(F.struct(F.col("event_at"), F.col("_rank"), F.col("msg")))).alias("_msgs"))
    status = F.coalesce(F.col("_last.status"), F.lit("running"))
    finished = F.when(status != "running", F.col("_last.event_at"))
    return folded.select(*keys, "pipeline_name", "started_at", finished.alias("finished_at"),
                         status.alias("status"), "rows_in", "rows_out",
                         fold_messages(F.transform("_msgs", lambda e: e["msg"])).alias("msg"))


def run_log(events: DataFrame) -> DataFrame:
    """One row per run: pipeline, start, finish, final status, summed rows and appended messages.

    Status and messages come from run-level events (no task name); the row
    counts sum every event of the run.  A run without a final event stays
    ``running`` with no finish time.
    """
    distinct = events.distinct()
    run_level = distinct.where(F.col("task_name").isNull())
    status = _fold(run_level, ["run_id"]).select("run_id", "finished_at", "status", "msg")
    totals = distinct.groupBy("run_id").agg(F.min("pipeline_name").alias("pipeline_name"),
                                            F.min("event_at").alias("started_at"),
                                            F.sum("rows_in").cast("long").alias("rows_in"),
                                            F.sum("rows_out").cast("long").alias("rows_out"))
    out = totals.join(status, "run_id", "left")
    return out.select("run_id", "pipeline_name", "started_at", "finished_at",
                      F.coalesce("status", F.lit("running")).alias("status"), "rows_in", "rows_out", "msg")


def task_log(events: DataFrame) -> DataFrame:
    """One row per run and step, folded like runs; ``task_id`` names the step of the run."""
    steps = events.distinct().where(F.col("task_name").isNotNull())
    folded = _fold(steps, ["run_id", "task_name"])
    return folded.select(F.md5(F.concat_ws("/", "run_id", "task_name")).alias("task_id"), "run_id", "task_name",
                         "started_at", "finished_at", "status", "rows_in", "rows_out", "msg")


def run_summary(runs: DataFrame) -> DataFrame:
    """Per pipeline name: runs by final status, rows added and the last finish time."""
    def n(status):
        return F.count(F.when(F.col("status") == status, 1)).alias(status if status != "running" else "unfinished")
    return runs.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"), n("ok"), n("partial"), n("failed"), n("running"),
        F.sum("rows_out").cast("long").alias("rows_out"), F.max("finished_at").alias("last_finished"))
