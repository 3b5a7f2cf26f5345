"""Passages of test questions and answers in a corpus, so that a model isn't tested on what it was trained on.

Item texts are cut into windows of consecutive normalised words.  One
Aho-Corasick automaton of all windows reads each document once; what it finds
is mapped back to the characters of the original text.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.texts import checkpointed, on_texts, text_blocks

#: Consecutive words that have to agree; items with fewer words have to agree as a whole.
WINDOW_WORDS = 10
#: A word is a run of digits, letters a to z and characters outside ASCII.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same normalisation for the bytes of a text: small letters, and a space for all that parts words.
FOLD = bytes(code if chr(code) in "0123456789" + LOWER or code > 127 else code + 32 if chr(code) in UPPER else 32 for code in range(256))
#: Characters of windows in an automaton, which takes some 60 bytes for each. A longer list is looked for in several passes.
PART_CHARS = 4_000_000
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
FOUND_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


def item_windows(items: DataFrame, text: str, item_id: str) -> DataFrame:
    """Each distinct window of the items (window, n_words) with the ids of its items."""
    words = items.select(F.col(item_id).cast("string").alias("item"),
                         F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({ITEM_WORD})"), F.lit(1)).alias("words"))
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))
    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda at: F.array_join(F.slice("words", at, WINDOW_WORDS), " "))
    return (words.where("size(words) > 0").select("item", F.explode(windows).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


@functools.lru_cache(maxsize=1)
def automaton_of(windows: tuple[tuple[str, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    """The automaton of windows with a space at either end.  A character stands for a byte, so places are byte offsets."""
    automaton = ahocorasick.Automaton()
    for window, items in windows:
        automaton.add_word(f" {window} ".encode().decode("latin-1"), (window.count(" ") + 1, items))
    automaton.make_automaton()
    return automaton


def search(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Words of a text, those inside windows, the items of these windows, and the characters that they cover."""
    folded = text.translate(FOLD)
    words = folded.split()
    line = b" %s " % b" ".join(words)
    hits = list(automaton.iter(line.decode("latin-1"))) if words and len(automaton) else []
    if not hits:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    after = np.searchsorted(gaps, [end for end, _ in hits])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, after - [length for _, (length, _) in hits], 1)
    np.add.at(edges, after, -1)
    hit = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]])
    first, last = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1) - 1
    # Where each word starts and ends in the text, in bytes and then in characters.
    inside = np.concatenate([[0], np.frombuffer(folded, np.uint8) != 32, [0]])
    starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    spans = [{"start": int(a), "end": int(b)} for a, b in zip(chars[starts[first]], chars[ends[last]], strict=True)]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted({item for _, (_, items) in hits for item in items}), "spans": spans}


def searcher(windows: tuple[tuple[str, tuple[str, ...]], ...]) -> Callable[[Column], Column]:
    """An Arrow function from texts to what ``search`` finds in them."""

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = automaton_of(windows)
        for texts in batches:
            rows = [search(text or b"", automaton) for block in text_blocks(texts.cast(pa.binary())) for text in block]
            yield pa.array(rows, FOUND)

    return on_texts(found, FOUND_TYPE)


def union_of_spans(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap joined."""
    open_span = lambda done: F.element_at(done, -1)
    longer = lambda done, new: F.struct(open_span(done)["start"].alias("start"), F.greatest(open_span(done)["end"], new["end"]).alias("end"))
    return F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, new: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= new["start"]),
                                 F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer(done, new)))).otherwise(F.concat(done, F.array(new))))


def find_leaks(df: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id",
               part_chars: int = PART_CHARS) -> DataFrame:
    """``df`` with n_words, n_hit (words inside a window of an item), leaked_items (ids as texts, sorted), leaked_spans and contaminated.

    Spans are places in the original text, from ``start`` up to ``end``.  Null
    and empty texts have no words and no hits; null and empty items match
    nothing.  Items without an id mark words, but aren't listed.  Repeated rows
    and items change nothing.  Columns of ``df`` with the names of new ones are replaced.
    """
    windows = checkpointed(item_windows(items, item_text, item_id))
    size = F.octet_length("window") + F.coalesce(F.octet_length(F.array_join("items", "")), F.lit(0))
    parts = -(-int(windows.agg(F.sum(size)).first()[0] or 0) // part_chars) or 1
    found = []
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        listed = searcher(tuple(sorted((r["window"], tuple(sorted(r["items"]))) for r in rows)))
        found.append(f"leaks_{part}_of_{parts}")
        df = df.withColumn(found[-1], listed(F.col(text)))
        if parts > 1:
            # Kept before the next automaton is built, so that a task never holds two.
            df = checkpointed(df)
    first = F.col(found[0])
    if parts == 1:
        hits, listed, spans = first["n_hit"], first["items"], first["spans"]
    else:
        listed = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in found)))))
        spans = union_of_spans(F.flatten(F.array(*(F.col(c)["spans"] for c in found))))
        words = lambda span: F.regexp_count(F.substring(F.translate(text, UPPER, LOWER), span["start"] + 1, span["end"] - span["start"]), F.lit(ITEM_WORD))
        hits = F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + words(span))
    return df.withColumns({"n_words": first["n_words"], "n_hit": hits, "leaked_items": listed, "leaked_spans": spans,
                           "contaminated": F.size(spans) > 0}).drop(*found)


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items these are."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), "contaminated", "leaked_spans")
