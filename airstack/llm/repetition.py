"""Quality rules from repetition: how much of a text lies in duplicated word runs and lines.

Each task hashes the words of a block of texts, rolls those hashes into hashes
of word runs of several lengths, and measures in numpy which characters lie in
runs that occur twice or more in the same text, and in repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.texts import WORDS, on_texts, text_blocks

#: Largest share of a text's word characters that may lie in duplicated runs of so many words.
RUN_LIMITS = {5: 0.40, 8: 0.30, 12: 0.25}
#: Largest share that may lie in lines which repeat an earlier line.
LINE_LIMIT = 0.30
#: The base rule: at least so many words, and at most so many percent of them in duplicated runs of BASE_RUN words.
MIN_WORDS, BASE_RUN, MAX_REPEATED_PERCENT = 20, 8, 30
SYMBOLS = "#*$%&|<>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (*(f"run_share_{n}" for n in RUN_LIMITS), "line_share")
TYPE = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},{','.join(f'{c}:double' for c in SHARES)}>"


def duplicated_words(hashes: np.ndarray, text_of: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each run length, which words lie in a run that occurs twice or more in its text."""
    out, total = {}, len(hashes)
    rolled = (text_of.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    for n in range(1, max(lengths) + 1):
        # The hash of n words from each start is that of n - 1 words, rolled on by one.
        rolled = rolled[: max(0, total - n + 1)] * MULTIPLIER + hashes[n - 1:]
        rolled ^= rolled >> np.uint64(29)
        if n in lengths:
            starts = np.flatnonzero(text_of[: len(rolled)] == text_of[n - 1:])
            runs = rolled[starts]
            ordered = np.sort(runs)
            twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            edge = np.zeros(total + 1, np.int64)
            if len(twice):
                place = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
                again = starts[twice[place] == runs]
                edge[again] += 1
                edge[again + n] -= 1
            out[n] = np.cumsum(edge[:-1]) > 0
    return out


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the word characters in them."""
    lines = text.split("\n")
    seen: set[str] = set()
    if len(set(lines)) == len(lines):
        return 0, 0
    count = chars = 0
    for line in lines:
        if line in seen:
            if words := WORDS.findall(line):
                count, chars = count + 1, chars + sum(map(len, words))
        seen.add(line)
    return count, chars


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """COUNTS and SHARES of each text."""
    words = [WORDS.findall(text) for text in texts]
    n_words = np.array([len(row) for row in words], np.int64)
    flat = [word for row in words for word in row]
    text_of = np.repeat(np.arange(len(texts)), n_words)
    chars = np.fromiter(map(len, flat), np.int64, len(flat))
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    covered = duplicated_words(hashes, text_of, sorted({BASE_RUN, *RUN_LIMITS}))
    per_text = lambda weights: np.bincount(text_of, weights, len(texts)).astype(np.int64)
    word_chars, lines = per_text(chars), np.array([repeated_lines(text) for text in texts], np.int64).reshape(-1, 2)
    whole = np.maximum(word_chars, 1)
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": np.array([sum(map(text.count, SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": lines[:, 0], "n_repeat_words": per_text(covered[BASE_RUN]),
        **{f"run_share_{n}": per_text(chars * covered[n]) / whole for n in RUN_LIMITS}, "line_share": lines[:, 1] / whole}


def repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of each text of an Arrow column."""
    for texts in batches:
        parts = [measure(block) for block in text_blocks(texts)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0, kind), *(part[c] for part in parts)]))
             for names, kind in ((COUNTS, np.int64), (SHARES, np.float64)) for c in names], [*COUNTS, *SHARES])


def judge_repetition(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measures of each text, base_failed and kept.

    Null and empty texts have no words, so they fail the base rule and are not
    kept.  Texts are measured whole; rows that repeat are judged alike.
    Columns of ``df`` with the names of new ones are replaced.
    """
    counted = df.withColumn("repetition", on_texts(repetition, TYPE)(F.col(text)))
    counted = counted.withColumns({c: F.col(f"repetition.{c}") for c in (*COUNTS, *SHARES)}).drop("repetition")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    fine = F.col("line_share") <= LINE_LIMIT
    for n, limit in RUN_LIMITS.items():
        fine &= F.col(f"run_share_{n}") <= limit
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judge_repetition(documents).drop("text")
