"""What several text operators share: the word pattern and bounded slices of Arrow text columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.session import shared_dir

#: A word is a run of characters other than the space and the five ASCII line and tab controls.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)
#: Characters handled at a time inside a task, so that its memory doesn't follow the batch size.
BLOCK_CHARS = 1_000_000
#: Rows in an Arrow batch.  Texts are long: Spark's usual 10,000 of them take hundreds of megabytes in each worker.
BATCH_ROWS = 1_000


def text_blocks(texts: pa.Array, max_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``max_chars`` characters (one text at least)."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // max_chars
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for begin, end in zip(starts, starts[1:], strict=False):
        yield [text or "" for text in texts.slice(begin, end - begin).to_pylist()]


def on_texts(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], returns: str) -> Callable[[Column], Column]:
    """An Arrow function over texts; it also limits the session's Arrow batches to BATCH_ROWS."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return F.arrow_udf(function, returns)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold_of(doc_id: Column, parts: int) -> Column:
    """The stable part (0 to parts - 1) that a row belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(parts)).cast("int")


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
