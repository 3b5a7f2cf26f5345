"""Mix sources to target weights with a low-discrepancy schedule.

The documents of a source, shuffled by a hash, form one long stream of words
that is cut into blocks of equal size.  A slot of the mix gets its source from
the golden-ratio sequence mapped through the cumulative weights, so that every
stretch of the mix has nearly the target shares; its rank among the slots of
that source says which block it takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstack.llm.texts import checkpointed, word_count

#: Words in a block.
BLOCK_WORDS = 1024
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input, and how often a source may be used.
SHARE, MOST_PASSES = 1.5, 2
#: Slots that are ranked together, and stretches that a source's hash order is divided into.
SLOTS_TOGETHER, STRETCH_BITS = 65_536, 12
GOLDEN = 0x9E3779B97F4A7C15


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Words to take from each source: by weight, at most ``most`` times its size, with the excess shared anew."""
    out, open_ = [0.0] * len(sizes), {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    while open_:
        share = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else share * weights[i]
            total -= out[i]
        open_ = open_ - full if full else set()
    return out


def running_start(df: DataFrame, group: str, stretch: Column, order: Sequence[str], value: str, start: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of the same group.

    ``stretch`` rises with ``order`` and divides each group, so that no task
    sorts a whole group: sums of whole stretches are added to those within one.
    """
    rows = df.withColumn("stretch", stretch)
    sums = rows.groupBy(group, "stretch").agg(F.sum(value).alias("in_stretch"))
    before = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, "stretch", F.coalesce(F.sum("in_stretch").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(sums, [group, "stretch"])
            .withColumn(start, F.col("before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("stretch", "before"))


def slot_sources(cumulative: np.ndarray) -> Column:
    """Source number of each slot: a golden-ratio point, looked up among the cumulative shares."""

    @F.arrow_udf("int")
    def source(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slots in batches:
            points = ((slots.to_numpy().astype(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN) >> np.uint64(11)) / 2.0**53
            yield pa.array(np.minimum(np.searchsorted(cumulative, points, side="right"), len(cumulative) - 1).astype(np.int32))

    return source(F.col("slot"))


def schedule(spark: SparkSession, sizes: Sequence[int], wanted: Sequence[float], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: slot, source_no, pass, block and the words it takes from that block's start.

    A source's slots go through its blocks in order, and start again after the
    last.  Slots beyond its target are left out; blocks that the sequence
    hasn't reached by its end follow as last slots, so each source gets its target to the word.
    """
    rows = []
    for i, (size, words) in enumerate(zip(sizes, wanted, strict=True)):
        if words >= 1:
            passes, rest = divmod(math.floor(words), size)
            blocks = math.ceil(size / block_words)
            rows.append((i, size, math.floor(words), blocks, passes * blocks + math.ceil(rest / block_words)))
    shares = np.array([0.0] * len(sizes))
    for i, *_, slots in rows:
        shares[i] = slots
    total = int(shares.sum())
    of = spark.createDataFrame(rows, "source_no int, size long, wanted long, blocks long, slots long")
    if not total:
        return of.selectExpr("0L slot", "source_no", "0L pass", "0L block", "0L words").limit(0)
    slots = spark.range(total).withColumnRenamed("id", "slot")
    slots = slots.withColumn("source_no", slot_sources(np.cumsum(shares) / total)).withColumn("one", F.lit(1).cast("long"))
    ranked = running_start(slots, "source_no", F.floor(F.col("slot") / SLOTS_TOGETHER), ["slot"], "one", "rank")
    reached = slots.groupBy("source_no").agg(F.count("*").alias("reached"))
    missing = (of.join(reached, "source_no", "left").fillna(0, ["reached"]).where("reached < slots")
               .select("source_no", F.explode(F.sequence("reached", F.col("slots") - 1)).alias("rank"))
               .select((F.lit(total) + F.col("rank")).alias("slot"), "source_no", "rank"))
    taken = ranked.select("slot", "source_no", "rank").unionByName(missing).join(of, "source_no").where("rank < slots")
    taken = taken.withColumns({"pass": F.expr("rank div blocks"), "block": F.expr("rank % blocks")})
    last = F.col("wanted") - F.col("pass") * F.col("size")
    ends = F.least((F.col("block") + 1) * block_words, "size", last)
    return taken.select("slot", "source_no", "pass", "block", (ends - F.col("block") * block_words).alias("words"))


def mix(rows: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """``rows`` with source_size, target and taken: the words that the mix takes from each row, repeats counted.

    ``size`` holds the words of a row.  The rows are sorted and joined, so give
    ids, sources and sizes rather than texts.  Sources are ordered by name, null
    last.  Every row stays; rows of null or zero size have nothing taken.  Rows
    that repeat are rows of their own.  Columns of ``rows`` with the names of
    new ones are replaced.  The driver holds one row for each source.
    """
    spark = rows.sparkSession
    rows = rows.drop("source_size", "target", "taken").fillna(0, [size])
    found = rows.groupBy(F.col(source).alias("name")).agg(F.sum(size).alias("words")).collect()
    found = sorted(found, key=lambda r: (r["name"] is None, (r["name"] or "").encode()))
    sizes = [int(r["words"]) for r in found]
    wanted = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], SHARE * sum(sizes))
    of = spark.createDataFrame([(r["name"], i, sizes[i], wanted[i]) for i, r in enumerate(found)],
                               "source_name string, source_no int, source_size long, target double")
    # The columns of the caller travel as one, so none can clash with those made here.
    rows = rows.select(F.struct("*").alias("row"), F.col(size).cast("long").alias("size"))
    rows = rows.join(of, F.col(f"row.{source}").eqNullSafe(F.col("source_name"))).drop("source_name")
    placed = rows.withColumn("place", F.xxhash64(F.lit("shuffle"), F.col(f"row.{key}")))
    placed = running_start(placed, "source_no", F.shiftright("place", 64 - STRETCH_BITS), ["place", f"row.{key}", "size"], "size", "first_word")
    placed = placed.drop("place")
    filled = placed.where("size > 0")
    last_word = F.col("first_word") + F.col("size") - 1
    pieces = filled.select("source_no", "first_word", last_word.alias("last_word"), F.explode(F.sequence(
        F.floor(F.col("first_word") / block_words), F.floor(last_word / block_words))).alias("block"))
    block_start = F.col("block") * block_words
    overlap = F.least(F.col("last_word") + 1, block_start + F.col("words")) - F.greatest(F.col("first_word"), block_start)
    taken = (pieces.join(schedule(spark, sizes, wanted, block_words), ["source_no", "block"])
             .groupBy("source_no", "first_word").agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken")))
    out = filled.join(taken, ["source_no", "first_word"], "left").unionByName(
        placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return out.fillna(0, ["taken"]).select("row.*", "source_size", "target", "taken")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
