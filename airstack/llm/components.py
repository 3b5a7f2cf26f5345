"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstack.llm.texts import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node in ``links`` (a, b).

    Each round hangs a node's larger neighbours under its smallest one, then the
    node and its smaller neighbours likewise, until every component is a star.
    Both steps are aggregations and joins, and the number of rounds grows with the logarithm of
    the longest path.  Links with a null end are ignored.
    """
    down = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a is not null and b is not null and a != b").distinct())
    before = None
    while (now := tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                 .unionByName(least.select("a", F.col("least").alias("b"))))
        down = checkpointed(small.distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
