"""Landing whole API responses, each a JSON document with a list of measurements under ``results``."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.functions.json_check import is_json_value
from airstack.sources.landing import file_path_of, land_rows, load_id_for, new_files

RESULTS = "results"
NO_PAGE = "not a JSON document with a list of results"
_SPACE = " \t\r\n"
# Only the places of values are of interest, so numbers stay texts.
_VALUES = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str)


def _skip_space(text: str, at: int) -> int:
    while text[at] in _SPACE:
        at += 1
    return at


def members(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """Key (null in a list), start and end of each value in the object or list that starts at ``at``; the text is valid JSON."""
    named, at = text[at] == "{", _skip_space(text, at + 1)
    while text[at] not in "]}":
        key = None
        if named:
            key, at = _VALUES.raw_decode(text, at)
            at = _skip_space(text, _skip_space(text, at) + 1)
        end = _VALUES.raw_decode(text, at)[1]
        yield key, at, end
        at = _skip_space(text, end)
        if text[at] == ",":
            at = _skip_space(text, at + 1)


def results_of(page: str | None) -> list[str] | None:
    """The elements of a page's list of results, as they are written; null if there is no such list.  The last of equal keys counts."""
    if not page or page[_skip_space(page + "x", 0):][:1] != "{":
        return None
    start = next((at for key, at, _ in reversed(list(members(page, _skip_space(page, 0)))) if key == RESULTS), None)
    if start is None or page[start] != "[":
        return None
    return [page[at:end] for _, at, end in members(page, start)]


def split_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([results_of(page.as_py()) for page in pages], pa.list_(pa.string()))


def saved_pages(spark, folder: str, src: str) -> DataFrame:
    """The files below a folder as pages (file_path, src, received_at, page)."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(file_path_of(F.col("_metadata.file_path")).alias("file_path"), F.lit(src).alias("src"),
                        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("page"))


def land_pages(wh, pages: DataFrame, clock=None) -> DataFrame:
    """Land pages (file_path, src, received_at, page): a load for each page and a raw row for each of its results.

    A result's text lands as it is written in the page, so ``12.50`` stays ``12.50``.  A
    page that isn't JSON or has no list of results, such as a rate-limit notice, is recorded among the
    refused lines, and its load has no rows.  Pages whose load is ``ok`` are skipped.
    Returns the rows that this call landed (file_path, line_no as the place in the list, src, payload, load_id, raw_id, loaded_at).
    """
    with wh.writer_lock():
        loads = new_files(wh, pages.groupBy("file_path").agg(F.min("src").alias("src"), F.min("received_at").alias("started_at")))
        todo = pages.join(loads.select(F.col("src_ref").alias("file_path")), "file_path", "left_semi").dropDuplicates(["file_path"])
        valid = F.when(is_json_value(F.col("page")), F.col("page"))
        # Split once: the landed rows and the refused pages both come from it.
        found = todo.withColumn("results", F.arrow_udf(split_pages, "array<string>")(valid)).checkpoint()
        rows = found.select("file_path", "src", F.col("received_at").alias("loaded_at"), load_id_for(F.col("file_path")).alias("load_id"),
                            F.posexplode("results").alias("line_no", "payload")).withColumn("line_no", F.col("line_no").cast("long") + 1)
        refused = found.where("results is null").select("file_path", F.lit(None).cast("long").alias("line_no"), "src", F.col("page").alias("line"),
                                                        F.lit(NO_PAGE).alias("reason"))
        landed = land_rows(wh, loads, rows, refused, clock)
    return landed.select("file_path", "line_no", "src", "payload", "load_id", "raw_id", "loaded_at")
