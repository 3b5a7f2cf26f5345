"""A warehouse of Parquet tables under one root folder.

Layout (one folder per table, grouped by layer)::

    stg/measurements_raw      partitioned by load_id
    stg/load_registry         registry versions, append-only
    proc/measurements_clean   partitioned by month_id
    dm/dim_date, dm/dim_location, dm/dim_parameter
    dm/fact_measurement       partitioned by month_id
    dm/fact_archive           facts of old months, moved out of the fact table
    svc/mv_daily_agg          partitioned by month_id, refreshed per month
    svc/refreshed_months      which facts each month of the aggregate covers
    svc/run_events, svc/error_log, svc/refused_lines, svc/caught_up_loads, svc/landed_ids

Tables are append-only (Parquet has no MERGE or UPDATE); idempotence comes
from anti joins on each table's identity.  Landed rows and registry versions
may also come from read-only sources outside the root.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstack import schemas
from airstack.session import shared_dir

#: Size of a data file that is large enough to be read well.
FILE_BYTES = 128 * 1024 * 1024

# table -> (layer, schema, partition column, sort column within files)
TABLES: dict[str, tuple[str, StructType, str | None, str | None]] = {
    "measurements_raw": ("stg", schemas.MEASUREMENTS_RAW, "load_id", "raw_id"),
    "load_registry": ("stg", schemas.LOAD_REGISTRY, None, None),
    "measurements_clean": ("proc", schemas.MEASUREMENTS_CLEAN, "month_id", "measured_at_utc"),
    "dim_date": ("dm", schemas.DIM_DATE, None, None),
    "dim_location": ("dm", schemas.DIM_LOCATION, None, None),
    "dim_parameter": ("dm", schemas.DIM_PARAMETER, None, None),
    "fact_measurement": ("dm", schemas.FACT_MEASUREMENT, "month_id", "measured_at_utc"),
    "fact_archive": ("dm", schemas.FACT_MEASUREMENT, "month_id", "measured_at_utc"),
    "mv_daily_agg": ("svc", schemas.DAILY_AGG, "month_id", "date_id"),
    "refreshed_months": ("svc", schemas.REFRESHED_MONTHS, None, None),
    "run_events": ("svc", schemas.RUN_EVENTS, None, None),
    "error_log": ("svc", schemas.ERROR_LOG, None, None),
    "refused_lines": ("svc", schemas.REFUSED_LINES, None, None),
    "landed_ids": ("svc", schemas.LANDED_IDS, None, None),
    "caught_up_loads": ("svc", schemas.CAUGHT_UP_LOADS, None, None),
}


@dataclass
class Warehouse:
    """Paths, reads and writes of the warehouse tables.

    ``raw_sources`` and ``registry_sources`` are extra read-only Parquet paths
    whose rows count as landed rows and registry versions.
    """

    spark: SparkSession
    root: str
    raw_sources: list[str] = field(default_factory=list)
    registry_sources: list[str] = field(default_factory=list)

    def path(self, table: str) -> str:
        layer = TABLES[table][0]
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def schema(self, table: str) -> StructType:
        return TABLES[table][1]

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _read_path(self, path: str, schema: StructType) -> DataFrame:
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        # Spark sees that this is empty, so that no row is shuffled to be compared with it.
        return self.spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))

    def read(self, table: str, months: list[int] | None = None) -> DataFrame:
        """Read a stored table with its schema; ``months`` prunes month partitions."""
        df = self._read_path(self.path(table), self.schema(table))
        if months is not None:
            df = df.where(F.col("month_id").isin([int(m) for m in months]))
        return df

    def raw(self) -> DataFrame:
        """Landed rows: the warehouse's own landing table plus read-only sources."""
        frames = [self.read("measurements_raw")]
        frames += [self.spark.read.schema(schemas.MEASUREMENTS_RAW).parquet(p) for p in self.raw_sources]
        # A folder name can't hold an empty load id, so Spark stores it as null.
        return _union(frames).withColumn("load_id", F.coalesce("load_id", F.lit("")))

    def registry(self) -> DataFrame:
        """Registry versions: the warehouse's own plus read-only sources."""
        frames = [self.read("load_registry")]
        frames += [self.spark.read.schema(schemas.LOAD_REGISTRY).parquet(p) for p in self.registry_sources]
        return _union(frames)

    def append(self, df: DataFrame, table: str, metrics: list[Column] | None = None) -> dict:
        """Append rows to a table and return their count (``rows``) and extra metrics.

        Rows are rebalanced on the partition column, so AQE splits a hot
        month into several files and merges small ones; files are sorted by
        time within a month so Parquet min/max statistics skip row groups.
        Counts are observed after the rebalance, during the write itself.
        """
        _, schema, part, sort_col = TABLES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out = out.hint("rebalance", part) if part else out.hint("rebalance")
        if part:
            out = out.sortWithinPartitions(part, sort_col)
        obs = Observation(f"append_{table}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or []))
        writer = out.write.mode("append")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(table))
        return obs.get

    def overwrite_months(self, df: DataFrame, table: str) -> dict:
        """Replace exactly the month partitions present in ``df``; other months are not rewritten."""
        _, schema, part, sort_col = TABLES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out = out.hint("rebalance", part).sortWithinPartitions(part, sort_col)
        obs = Observation(f"overwrite_{table}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("months"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(self.path(table)))
        return obs.get

    def replace(self, df: DataFrame, table: str) -> dict:
        """Replace a whole table, which ``df`` must not read."""
        _, schema, part, sort_col = TABLES[table]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out = out.hint("rebalance", part).sortWithinPartitions(part, sort_col)
        obs = Observation(f"replace_{table}")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("months"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(part).parquet(self.path(table)))
        return obs.get

    def replace_months(self, df: DataFrame, table: str, months: list[int]) -> dict:
        """Replace the given months by the rows of ``df``, which may read the same table; other months stay as they are.

        A month without any rows in ``df`` is overwritten by an empty file.  Each month
        is replaced on its own, so repeating a stopped call completes it.
        """
        written = self.overwrite_months(df.where(F.col("month_id").isin(months)), table)
        columns = [f for f in self.schema(table).fields if f.name != "month_id"]
        for month in set(months) - set(written["months"]):
            path = f"{self.path(table)}/month_id={month}"
            if self._exists(path) and self.spark.read.schema(StructType(columns)).parquet(path).take(1):
                self.spark.createDataFrame([], StructType(columns)).coalesce(1).write.mode("overwrite").parquet(path)
        return written

    def month_versions(self, table: str) -> dict[int, str]:
        """For each month folder of a table, a text that changes whenever its files do; no file is read."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for folder in fs.listStatus(path) if fs.exists(path) else []:
            name = folder.getPath().getName()
            if name.startswith("month_id="):
                size = fs.getContentSummary(folder.getPath())
                found[int(name[9:])] = f"{size.getFileCount()} {size.getLength()} {folder.getModificationTime()}"
        return found

    def month_files(self, table: str) -> dict[int, tuple[int, int]]:
        """For each month folder of a table, how many data files it holds and their bytes."""
        return self._month_files(self.path(table))

    def _month_files(self, folder: str) -> dict[int, tuple[int, int]]:
        fs, path = self._files(folder)
        found = {}
        for month in fs.listStatus(path) if fs.exists(path) else []:
            if month.getPath().getName().startswith("month_id="):
                sizes = [f.getLen() for f in fs.listStatus(month.getPath()) if f.getPath().getName()[0] not in "._"]
                found[int(month.getPath().getName()[9:])] = (len(sizes), sum(sizes))
        return found

    def _files(self, path: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def rewrite_months(self, table: str, months: list[int], file_bytes: int, after_write: Callable[[str], None]) -> None:
        """Write the rows of some months anew, in one file for every ``file_bytes``.

        These rows may be all there is, so they are first copied to a folder of their own, which is
        marked once it is whole.  From then on the next holder of the writer lock completes a rewrite that was stopped.
        """
        sizes = self.month_files(table)
        copy = f"{self.root.rstrip('/')}/_rewrites/{table}/{uuid.uuid4().hex}"
        self._write_merged(self.read(table, months), table, {month: sizes[month][1] for month in months}, file_bytes, copy)
        after_write(f"copy of {table}")
        fs, folder = self._files(copy)
        fs.createNewFile(self._files(f"{copy}/_WHOLE")[1])
        after_write(f"mark of {table}")
        self._take_copy(table, copy, file_bytes)
        after_write(table)
        fs.delete(folder, True)

    def _take_copy(self, table: str, copy: str, file_bytes: int) -> None:
        sizes = {month: size for month, (_, size) in self._month_files(copy).items()}
        self._write_merged(self.spark.read.schema(self.schema(table)).parquet(copy), table, sizes, file_bytes, self.path(table))

    def _write_merged(self, df: DataFrame, table: str, sizes: dict[int, int], file_bytes: int, path: str) -> None:
        """Replace the months by the rows of ``df``; a large month is divided by time."""
        _, _, part, sort_col = TABLES[table]
        files = F.create_map(*(F.lit(n) for month, size in sizes.items() for n in (month, max(1, size // file_bytes))))
        passed = (F.unix_micros(sort_col) - F.unix_micros(F.date_trunc("month", sort_col))) / F.lit(31 * 86_400_000_000)
        stretch = F.floor(passed * files[F.col(part)])
        (df.repartition(part, stretch).sortWithinPartitions(part, sort_col).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))

    def _complete_rewrites(self) -> None:
        """Complete rewrites that were stopped after their copy was whole; the copy stays, marked as taken."""
        fs, folder = self._files(f"{self.root.rstrip('/')}/_rewrites")
        for table in fs.listStatus(folder) if fs.exists(folder) else []:
            for copy in fs.listStatus(table.getPath()):
                path = copy.getPath().toString()
                if self._exists(f"{path}/_WHOLE") and not self._exists(f"{path}/_TAKEN"):
                    self._take_copy(table.getPath().getName(), path, FILE_BYTES)
                    fs.createNewFile(self._files(f"{path}/_TAKEN")[1])

    @contextmanager
    def writer_lock(self, timeout_s: float = 6 * 3600, poll_s: float = 0.5, lease_s: float = 600):
        """Hold the warehouse's single-writer lock for the duration of a run.

        Runs find new rows with anti joins and then append them, which is only
        correct when no other run appends in between.  The lock is a thread
        lock within this process plus, for other processes, a numbered file
        created exclusively under ``_writer`` in the warehouse root.  Its
        holder renews it while it runs and removes it at the end.  A file not renewed for
        ``lease_s`` seconds belongs to a process that died, and the next number is free to take.
        """
        local = _process_lock(self.root)
        local.acquire()
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root.rstrip('/')}/_writer")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        deadline = time.monotonic() + timeout_s
        stop = threading.Event()
        try:
            fs.mkdirs(folder)
            while True:
                held = [(int(f.getPath().getName()), f.getModificationTime()) for f in fs.listStatus(folder)]
                mine = path(folder, str(max([number for number, _ in held], default=0) + 1))
                free = all(renewed / 1000 + lease_s < time.time() for _, renewed in held)
                if free and fs.createNewFile(mine):
                    break
                if time.monotonic() > deadline:
                    raise TimeoutError(f"warehouse {self.root} is locked by another writer")
                time.sleep(poll_s)

            def renew() -> None:
                while not stop.wait(lease_s / 4):
                    fs.setTimes(mine, int(time.time() * 1000), -1)

            threading.Thread(target=renew, daemon=True).start()
            try:
                self._complete_rewrites()
                yield uuid.uuid4().hex
            finally:
                stop.set()
                fs.delete(mine, False)
        finally:
            local.release()

    def append_rows(self, rows: list[tuple], table: str) -> None:
        """Append a few driver-side rows (run events, registry versions)."""
        if rows:
            self.spark.createDataFrame(rows, self.schema(table)).coalesce(1).write.mode("append").parquet(
                self.path(table))


_PROCESS_LOCKS: dict[str, threading.Lock] = {}
_PROCESS_LOCKS_GUARD = threading.Lock()


def _process_lock(root: str) -> threading.Lock:
    with _PROCESS_LOCKS_GUARD:
        return _PROCESS_LOCKS.setdefault(root, threading.Lock())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
