"""Landing saved API record files as raw payload rows, one load per file.

A saved file may be delivered more than once: exact repeated rows count
once, and of rows sharing a file and line number the latest received wins.
Each line loses one leading byte-order mark and surrounding white space;
blank lines are skipped, lines that are not exactly one complete JSON value
are refused (and recorded), and the rest land.  A file's load id is derived
from its path, so landing a file again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstack.functions.json_check import is_json_value
from airstack.operators.dims import insert_if_absent
from airstack.operators.keys import assign_ids
from airstack.operators.registry import OK, current_load_status, registry_versions
from airstack.session import shared_dir

_BOM = "﻿"
NOT_JSON = "not one complete JSON value"
_EDGE_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"


def load_id_for(file_path: F.Column) -> F.Column:
    """A UUID-shaped load id derived from a file's path (stable across deliveries)."""
    h = F.md5(F.concat(F.lit("saved-file:"), file_path))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def latest_lines(saved: DataFrame) -> DataFrame:
    """One row per (file, line): exact copies once, otherwise the latest received."""
    w = Window.partitionBy("file_path", "line_no").orderBy(F.col("received_at").desc(), F.col("line").desc(),
                                                          F.col("src").desc())
    return saved.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def classify_lines(saved: DataFrame) -> DataFrame:
    """Latest lines with ``payload`` (the stripped text) and ``kind``: blank, refused or landed."""
    lines = latest_lines(saved)
    no_bom = F.when(F.col("line").startswith(_BOM), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    stripped = F.regexp_replace(no_bom, _EDGE_SPACE, "")
    kind = (F.when(F.col("payload") == "", F.lit("blank"))
            .when(is_json_value(F.col("payload")), F.lit("landed"))
            .otherwise(F.lit("refused")))
    return lines.withColumn("payload", stripped).withColumn("kind", kind)


def refused_lines(saved: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one complete JSON value, with their original text."""
    return (classify_lines(saved).where(F.col("kind") == "refused")
            .select("file_path", "line_no", "src", "line"))


def file_summary(saved: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct lines, blank, refused and landed lines."""
    deliveries = (saved.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("file_path").agg(F.max("_n").cast("long").alias("deliveries")))
    kinds = classify_lines(saved).groupBy("file_path").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("kind") == "blank", 1)).cast("long").alias("blank"),
        F.count(F.when(F.col("kind") == "refused", 1)).cast("long").alias("refused"))
    src = saved.groupBy("file_path").agg(F.min("src").alias("src"))
    return (kinds.join(src, "file_path").join(deliveries, "file_path")
            .select("file_path", "src", "deliveries", "lines", "blank", "refused",
                    (F.col("lines") - F.col("blank") - F.col("refused")).alias("landed")))


def landed_lines(saved: DataFrame) -> DataFrame:
    """Lines that land, with the load id of their file."""
    return (classify_lines(saved).where(F.col("kind") == "landed")
            .select("file_path", "line_no", "src", "payload", F.col("received_at").alias("loaded_at"))
            .withColumn("load_id", load_id_for(F.col("file_path"))))


def not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines that their load doesn't hold yet, with copy_no; a payload that a file repeats counts as often as it stands there."""
    same = ["load_id", "payload"]
    copy = lambda order: F.row_number().over(Window.partitionBy(*same).orderBy(order))
    held = stored.join(lines.select("load_id").distinct(), "load_id", "left_semi").withColumn("copy_no", copy("raw_id"))
    return lines.withColumn("copy_no", copy("line_no")).join(held.select(*same, "copy_no"), [*same, "copy_no"], "left_anti")


def last_raw_id(wh) -> int:
    """The largest id given to a landed row, as noted by the landing that gave it; the rows are only searched before the first one."""
    noted = wh.read("landed_ids").agg(F.max("last_raw_id")).first()[0]
    return int(noted if noted is not None else wh.raw().agg(F.max("raw_id")).first()[0] or 0)


def land_rows(wh, loads: DataFrame, rows: DataFrame, refused: DataFrame, clock=None) -> DataFrame:
    """Land rows as registered loads; the caller holds the writer lock.

    ``loads`` has load_id, src, src_ref and started_at; ``rows`` load_id, src, payload,
    loaded_at, file_path and line_no; ``refused`` file_path, line_no, src, line and reason.  Each load gets a
    ``running`` version, its rows are appended to the raw table (partitioned by load), refused
    lines are recorded, then an ``ok`` version tells the landed row count.  Repeating a landing that
    was stopped anywhere adds only what is missing.  Returns the rows that this call landed, with raw_id.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    opened = clock()
    none = lambda kind: F.lit(None).cast(kind)
    versions = loads.select("load_id", "src", "src_ref", "started_at", none("timestamp").alias("finished_at"),
                            F.lit(0).cast("long").alias("rows_ingested"), none("string").alias("checksum"))
    wh.append(registry_versions(versions, "running", F.lit(opened), finished=False), "load_registry")
    # Ids are fixed by a checkpoint inside assign_ids, so every use of the new rows sees the same ones.
    new = assign_ids(not_stored(rows, wh.raw()), "raw_id", ["file_path", "line_no", "payload", "copy_no"], last_raw_id(wh)).drop("copy_no")
    last = new.agg(F.max("raw_id")).first()[0]
    if last is not None:
        # Noted before the rows are there: a stop in between leaves a gap, but no id comes twice.
        wh.append_rows([(int(last), opened)], "landed_ids")
    wh.append(new, "measurements_raw")
    refused = refused.withColumn("recorded_at", F.lit(opened).cast("timestamp"))
    wh.append(insert_if_absent(refused, wh.read("refused_lines"), ["file_path", "line_no", "src", "line"], null_safe=True), "refused_lines")
    closed = max(clock(), opened + dt.timedelta(microseconds=1))
    counts = wh.raw().join(loads.select("load_id"), "load_id", "left_semi").groupBy("load_id").agg(F.count(F.lit(1)).alias("landed"))
    done = versions.join(counts, "load_id", "left").withColumns(
        {"rows_ingested": F.coalesce("landed", F.lit(0)).cast("long"), "finished_at": F.lit(closed).cast("timestamp")})
    wh.append(registry_versions(done, "ok", F.lit(closed), finished=True), "load_registry")
    return new


def new_files(wh, files: DataFrame) -> DataFrame:
    """Files (file_path, src, started_at) whose load isn't ``ok`` yet, as loads; fixed now, as landing them changes the registry."""
    shared_dir(wh.spark)
    done = current_load_status(wh.registry()).where(F.col("status") == OK).select("load_id")
    loads = files.select(load_id_for(F.col("file_path")).alias("load_id"), "src", F.col("file_path").alias("src_ref"), "started_at")
    return loads.join(done, "load_id", "left_anti").checkpoint()


def land_saved_records(wh, saved: DataFrame, clock=None) -> DataFrame:
    """Land saved files into the warehouse and register each new file's load.

    Files whose load is already ``ok`` are skipped, so landing again adds
    nothing.  A landing that was stopped anywhere is completed by the next one.
    Returns the rows that this call landed (file_path, line_no, src, payload,
    load_id, raw_id, loaded_at).
    """
    with wh.writer_lock():
        loads = new_files(wh, saved.groupBy("file_path").agg(F.min("src").alias("src"), F.min("received_at").alias("started_at")))
        todo = saved.join(loads.select(F.col("src_ref").alias("file_path")), "file_path", "left_semi")
        refused = refused_lines(todo).withColumn("reason", F.lit(NOT_JSON))
        rows = land_rows(wh, loads, landed_lines(todo), refused, clock)
    return rows.select("file_path", "line_no", "src", "payload", "load_id", "raw_id", "loaded_at")


def file_path_of(uri: F.Column) -> F.Column:
    """The path that a file's address stands for, with spaces and other letters as they are."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def numbered_in_file(rows: DataFrame) -> DataFrame:
    """Adds line_no, the place of each row in its file (columns file_path and block), from 1.

    A large file is read in blocks by several tasks.  Rows are numbered
    within their block; only one row for each block is needed to know how many lie before it.
    """
    rows = rows.withColumn("_at", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_path", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(blocks, ["file_path", "block"]).withColumn("line_no", F.col("_at") + F.col("_shift")).drop("_at", "_shift", "block")


def saved_files(spark, folder: str, src: str) -> DataFrame:
    """Lines of the text files below a folder, as ``land_saved_records`` takes them.

    Lines end at a line feed and nowhere else.  A file is received when it was last changed.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return numbered_in_file(lines.select(
        file_path_of(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.lit(src).alias("src"), F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("line")))


def land_folder(wh, folder: str, src: str, clock=None) -> DataFrame:
    """Land saved API files straight from the folder they lie in, one load per file."""
    return land_saved_records(wh, saved_files(wh.spark, folder, src), clock)


def land_payloads(wh, payloads: DataFrame, load_id: str, src: str, src_ref: str | None = None,
                  clock=None) -> dict:
    """Land a DataFrame of JSON payloads (column ``payload``, optionally ``line_no``) as one registered load.

    Rows that are not one complete JSON value are refused and recorded.  Landing
    the same payloads again, also after a stop, adds nothing; further payloads join the load.
    Returns ``{"landed": n, "refused": m}``, the rows that this call landed and refused.
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    opened = F.lit(clock()).cast("timestamp")
    line_no = (F.col("line_no") if "line_no" in payloads.columns else F.lit(None)).cast("long").alias("line_no")
    checked = payloads.select(F.lit(load_id).alias("load_id"), F.lit(src).alias("src"), "payload", opened.alias("loaded_at"),
                              F.lit(src_ref).cast("string").alias("file_path"), line_no, is_json_value(F.col("payload")).alias("_ok"))
    refused = checked.where(~F.col("_ok")).select("file_path", "line_no", "src", F.col("payload").alias("line"), F.lit(NOT_JSON).alias("reason"))
    with wh.writer_lock():
        load = wh.spark.range(1).select(F.lit(load_id).alias("load_id"), F.lit(src).alias("src"), F.lit(src_ref).cast("string").alias("src_ref"),
                                        opened.alias("started_at"))
        landed = land_rows(wh, load, checked.where("_ok").drop("_ok"), refused, clock)
        return {"landed": landed.count(), "refused": refused.count()}


def land_stored_rows(wh, raw: DataFrame) -> int:
    """Store raw rows that already have their ids, divided by load; rows that are there stay as they are.

    Returns the number of rows added.
    """
    with wh.writer_lock():
        stored = wh.raw().select("load_id", "raw_id")
        shared_dir(wh.spark)
        new = raw.join(stored, ["load_id", "raw_id"], "left_anti") if stored.take(1) else raw
        last = max(int(raw.agg(F.max("raw_id")).first()[0] or 0), last_raw_id(wh))
        wh.append_rows([(last, dt.datetime.now(dt.timezone.utc))], "landed_ids")
        return wh.append(new, "measurements_raw")["rows"]
