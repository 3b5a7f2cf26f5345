"""Registering loads that were landed without a registry entry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.operators.registry import current_load_status, registry_versions, unregistered_loads
from airstack.plans.warehouse import Warehouse
from airstack.session import shared_dir


def register_unregistered(wh: Warehouse, clock=None) -> DataFrame:
    """Open every unregistered landed load as ``running``, then close it as ``ok``.

    The ``ok`` version carries the landed row count and the first and last
    landing times.  Loads with any version are untouched, so registering
    again adds nothing.  Returns the new current versions of the loads
    registered by this call.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    with wh.writer_lock():
        # Fixed (checkpointed to the shared folder) before the first append changes the registry.
        shared_dir(wh.spark)
        todo = unregistered_loads(wh.raw(), wh.registry()).checkpoint(eager=True)
        opened = clock()
        wh.append(registry_versions(todo, "running", F.lit(opened), finished=False), "load_registry")
        closed = max(clock(), opened + dt.timedelta(microseconds=1))
        wh.append(registry_versions(todo, "ok", F.lit(closed), finished=True), "load_registry")
    current = current_load_status(wh.registry().join(todo.select("load_id"), "load_id", "left_semi"))
    return current.select("load_id", "src", "status", "rows_ingested", "started_at", "finished_at", "src_ref",
                          "checksum")
