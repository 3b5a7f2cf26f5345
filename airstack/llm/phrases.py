"""Phrases whose words occur together far more often than apart, for each language.

Phrases grow word by word.  A phrase can only be frequent if both phrases that
lack its first or its last word are, so only places where both are frequent
count.  The frequent phrases form a trie, kept as double arrays and sent to the
tasks in parts of bounded size.  Numpy moves all places of a block of text one
level down the trie at once and counts how they go on; Spark adds up the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstack.llm.double_array import DoubleArray
from airstack.llm.texts import BATCH_ROWS, checkpointed
from airstack.operators.keys import assign_ids

#: Occurrences that a phrase needs, its largest number of words, and the phrases reported for each language.
AT_LEAST, LONGEST, FIRST = 100, 5, 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences.
COVERED_PERCENT = 100
#: Language of texts that name none.
UNKNOWN = "und"
#: What parts the pieces of a text; phrases don't cross them.
BREAKS = ".,;:!?\n\v\f\r"
#: Small letters, a space for a tab, and a line feed for all that parts pieces.
FOLD = bytes(10 if chr(c) in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of text, or places in it, that a task handles at a time.
BLOCK = 4_000_000
#: Numbers in a stored row, about; Arrow batches hold BATCH_ROWS rows.
ROW_NUMBERS = 8_000
#: Words or phrases sent to the tasks at once (some 50 MB).  More of them take several passes.
PART = 2_000_000
NUMBERS = "array<int>"

Table = Iterator[pa.RecordBatch]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of each language, in blocks of about BLOCK bytes of text."""
    if not batch.num_rows:
        return
    langs = batch["lang"].dictionary_encode()
    size = pc.binary_length(batch["text"].cast(pa.large_binary())).to_numpy().astype(np.int64)
    group = np.cumsum(size) // BLOCK * len(langs.dictionary) + langs.indices.to_numpy()
    for one in np.unique(group):
        yield langs.dictionary[int(one % len(langs.dictionary))].as_py(), batch.take(pa.array(np.flatnonzero(group == one)))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts; their places if each break takes a place too; and where each text ends."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    text = np.frombuffer(b"".join(part + b"\n" for part in parts).translate(FOLD), np.uint8)
    inside = (text != 32) & (text != 10)
    edges = np.diff(np.concatenate([[False], inside, [False]]).view(np.int8))
    starts, stops, breaks = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), np.flatnonzero(text == 10)
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])])
    ends = np.cumsum([len(part) + 1 for part in parts])
    return words, np.arange(len(starts)) + np.searchsorted(breaks, starts), np.searchsorted(starts, ends) + np.searchsorted(breaks, ends)


def lists(ends: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """List columns whose rows end at the given places."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return {name: pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for name, values in columns.items()}


def flat(lists_of_numbers: pa.Array) -> np.ndarray:
    return lists_of_numbers.flatten().to_numpy(zero_copy_only=False)


def places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word at each place, and the state of the phrase that starts there; at first, that is the word itself."""
    words = flat(batch["words"])
    return words, flat(batch["states"]) if "states" in batch.schema.names else words


def count_words(batches: Table) -> Table:
    """Occurrences of each word in each block; a null word stands for all words."""
    for lang, rows in (block for batch in batches for block in by_language(batch)):
        found = words_of(rows["text"])[0]
        counts = found.value_counts()
        words = pa.concat_arrays([counts.field(0).cast(pa.string()), pa.nulls(1, pa.string())])
        times = pa.concat_arrays([counts.field(1), pa.array([len(found)], pa.int64())])
        yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(words)), "word": words, "n": times})


def number_words(listed: pa.Table) -> Callable[[Table], Table]:
    """Adds to each text's numbers those of the listed words; every other word and each break is a 0."""
    listed, known = listed.sort_by("id"), {}
    for lang in listed["lang"].unique().to_pylist():
        of_lang = listed.filter(pc.equal(listed["lang"], lang))
        known[lang] = of_lang["word"].combine_chunks().cast(pa.large_string()), of_lang["id"][0].as_py()

    def numbered(batches: Table) -> Table:
        for lang, rows in (block for batch in batches for block in by_language(batch)):
            words, places, ends = words_of(rows["text"])
            numbers = np.zeros(ends[-1], np.int32)
            if lang in known:
                values, first = known[lang]
                numbers[places] = pc.fill_null(pc.add(pc.index_in(words, value_set=values), first), 0).to_numpy(zero_copy_only=False)
            if "words" in rows.schema.names:
                numbers = np.maximum(numbers, flat(rows["words"]))
            yield pa.RecordBatch.from_pydict({"lang": rows["lang"], "text": rows["text"], **lists(ends, words=numbers)})

    return numbered


def keep_runs(batches: Table) -> Table:
    """Runs of two or more known words, with a 0 after each."""
    for batch in batches:
        numbers = np.append(0, flat(batch["words"]))
        alive = numbers > 0
        kept = alive & (np.roll(alive, 1) | np.roll(alive, -1))
        kept |= ~alive & np.roll(kept, 1)
        numbers = numbers[kept]
        stops = np.flatnonzero(numbers == 0) + 1
        ends = stops[np.flatnonzero(np.diff(stops // ROW_NUMBERS, append=-1))]
        yield pa.RecordBatch.from_pydict(lists(ends, words=numbers))


def candidates(states: np.ndarray) -> np.ndarray:
    """Places where a frequent phrase starts, and another one word later."""
    return np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))


def count_longer(length: int) -> Callable[[Table], Table]:
    """Occurrences in each block of phrases of ``length`` words, by edge: the state of all but the last word in its high half, and that word."""

    def counts(edges: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate([np.empty(0, np.int64), *edges]), return_counts=True)
        return pa.RecordBatch.from_pydict({"edge": found, "n": times})

    def counted(batches: Table) -> Table:
        waiting, size = [], 0
        for batch in batches:
            words, states = places(batch)
            at = candidates(states)
            waiting.append((states[at].astype(np.int64) << 32) + words[at + length - 1])
            size += len(at)
            if size >= BLOCK:
                yield counts(waiting)
                waiting, size = [], 0
        yield counts(waiting)

    return counted


def advance(trie: DoubleArray, length: int) -> Callable[[Table], Table]:
    """Notes in ``after`` which frequent phrase of ``length`` words starts at each place, as far as this trie knows."""

    def moved(batches: Table) -> Table:
        for batch in batches:
            words, states = places(batch)
            after = flat(batch["after"]).copy() if "after" in batch.schema.names else np.zeros(len(states), np.int32)
            at = candidates(states)
            after[at] = np.maximum(after[at], trie.step(states[at], words[at + length - 1]))
            ends = np.cumsum(batch["words"].value_lengths().to_numpy())
            yield pa.RecordBatch.from_pydict(lists(ends, words=words, states=states, after=after))

    return moved


def keep_phrases(length: int) -> Callable[[Table], Table]:
    """Only words inside frequent phrases of ``length`` words, with the state of the phrase that starts at each."""

    def kept(batches: Table) -> Table:
        for batch in batches:
            words, after = flat(batch["words"]), flat(batch["after"])
            edges = np.zeros(len(words) + length, np.int64)
            starts = np.flatnonzero(after)
            edges[starts] += 1
            edges[starts + length] -= 1
            inside = np.cumsum(edges[: len(words)]) > 0
            ends = np.append(0, np.cumsum(inside))[np.cumsum(batch["words"].value_lengths().to_numpy())]
            yield pa.RecordBatch.from_pydict(lists(ends[np.diff(ends, prepend=0) > 0], words=words[inside], states=after[inside]))

    return kept


def in_passes(df: DataFrame, listed: DataFrame, step: Callable[[pa.Table], Callable[[Table], Table]], between: str,
              last: Callable[[Table], Table], result: str, part: int) -> DataFrame:
    """Runs ``step`` for each part of the listed rows (numbered from 1 by id), then ``last``; the result is kept.

    A part is bounded, so it can be sent to every task.  Usually there is only one.
    """
    rows = int(listed.agg(F.max("id")).first()[0] or 0)
    for start in range(0, max(rows, 1), part):
        run = step(listed.where(F.col("id").between(start + 1, start + part)).toArrow())
        if start + part < rows:
            df = checkpointed(df.mapInArrow(run, between))
    return checkpointed(df.mapInArrow(lambda batches: last(run(batches)), result))


def trie_step(length: int) -> Callable[[pa.Table], Callable[[Table], Table]]:
    def of(edges: pa.Table) -> Callable[[Table], Table]:
        return advance(DoubleArray.of(*(edges[c].to_numpy() for c in ("state", "word", "id"))), length)

    return of


def frequent_phrases(df: DataFrame, at_least: int = AT_LEAST, longest: int = LONGEST, part: int = PART) -> DataFrame:
    """Words, and phrases of up to ``longest`` words, with ``at_least`` occurrences: lang, phrase, size (its words), f.

    ``df`` has lang and text.  A null phrase of size 0 stands for all words of a language.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    texts = df.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("f"))
    counts = checkpointed(counts.where((F.col("f") >= at_least) | F.col("word").isNull()))
    words = checkpointed(assign_ids(counts.where("word is not null"), "id", ["lang", "word"], 0))
    rows = in_passes(texts, words, number_words, f"lang string, text string, words {NUMBERS}", keep_runs, f"words {NUMBERS}", part)
    level = words.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "f")
    levels = [counts.where("word is null").select(F.lit(0).alias("id"), "lang", F.col("word").alias("phrase"), F.lit(0).alias("size"), "f"), level]
    last_words = words.select(F.col("id").alias("word"), F.col("word").alias("last_word"))
    for length in range(2, longest + 1):
        edges = rows.mapInArrow(count_longer(length), "edge long, n long").groupBy("edge").agg(F.sum("n").alias("f")).where(F.col("f") >= at_least)
        edges = edges.select(F.shiftright("edge", 32).alias("state"), F.col("edge").bitwiseAND(2**32 - 1).alias("word"), "f")
        edges = checkpointed(assign_ids(edges, "id", ["state", "word"], 0))
        level = checkpointed(edges.join(level.select(F.col("id").alias("state"), "lang", "phrase"), "state").join(last_words, "word")
                             .select("id", "lang", F.concat_ws(" ", "phrase", "last_word").alias("phrase"), F.lit(length).alias("size"), "f"))
        levels.append(level)
        if length < longest:
            rows = in_passes(rows, edges, trie_step(length), f"words {NUMBERS}, states {NUMBERS}, after {NUMBERS}", keep_phrases(length),
                             f"words {NUMBERS}, states {NUMBERS}", part)
    return reduce(DataFrame.unionByName, levels).drop("id")


def cut(first: F.Column, last: F.Column) -> F.Column:
    """Words ``first`` to ``last`` of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(df: DataFrame, at_least: int = AT_LEAST, longest: int = LONGEST, first: int = FIRST,
                 covered_percent: int = COVERED_PERCENT, part: int = PART) -> DataFrame:
    """The ``first`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``df`` has lang and text; other columns are ignored.  A phrase with ``a``
    occurrences is cut after each of its words but the last.  The parts occur l and r
    times among the n words of the language, which gives floor(1000 a n / (l r));
    its lowest cut counts, the first one of equals.  Phrases mostly inside a
    longer one are dropped.  Equal scores are ranked by occurrences, then by phrase.

    A null language is ``und``.  Null and empty texts have no words, and rows
    that repeat count each time.  An empty table gives an empty one.
    """
    phrases = checkpointed(frequent_phrases(df, at_least, longest, part))
    found = phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    wider = found.where("size > 2")
    inner = (wider.select("lang", "a", F.explode(F.array(cut(F.lit(1), F.col("size") - 1), cut(F.lit(2), F.col("size")))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    found = found.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
    cuts = found.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("at"))
    cuts = cuts.select("*", cut(F.lit(1), F.col("at")).alias("left"), cut(F.col("at") + 1, F.col("size")).alias("right"))
    known = phrases.where("size > 0")
    total = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(total, "lang"))
    exact = lambda column: F.col(column).cast("decimal(17,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n"), exact("l") * exact("r"))
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
