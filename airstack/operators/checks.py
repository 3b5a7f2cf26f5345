"""Integrity checks that constraints would make in a database: keys and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_text(cols) -> F.Column:
    """A readable text of a key; NULL parts shown as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_keys(df: DataFrame, table_name: str, keys) -> DataFrame:
    """Key values held by more than one row (NULLs equal), with their count."""
    keys = list(keys)
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"),
                      F.col("n").cast("long"))


def check_references(child: DataFrame, child_name: str, child_key: str, parent: DataFrame, parent_name: str,
                     keys) -> DataFrame:
    """Child rows whose parent row is missing (a left anti join on the reference columns)."""
    keys = list(keys)
    orphans = child.join(parent.select(*keys).distinct(), keys, "left_anti")
    return orphans.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("ref"),
                          F.col(child_key).cast("string").alias("child_key"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)
