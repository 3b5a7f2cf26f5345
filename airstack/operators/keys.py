"""Dense integer ids assigned in parallel, in a given order.

Used for surrogate keys of new dimension members and for ids of landed rows.
Rows are range-partitioned and sorted on the order columns, each partition
numbers its rows, and a per-partition offset (one row per partition) turns
the local numbers into global ones.  The numbered rows are checkpointed to
the shared folder first, so a recomputed task can never renumber them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstack.session import shared_dir


def assign_ids(df: DataFrame, id_col: str, order_cols: list[str], start: int, id_type: str = "long",
               parallel: bool = True) -> DataFrame:
    """Add ``id_col`` = start+1, start+2, ... following ``order_cols`` (NULLs first).

    ``order_cols`` must identify a row, so the numbering is a total order and
    the same on any recomputation.  With ``parallel=False`` the rows are
    numbered by one ``row_number`` window, for sets known to be small (new
    members of a dimension that is itself broadcast-sized).
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    if not parallel:
        rank = F.row_number().over(Window.orderBy(*order))
        return df.withColumn(id_col, (F.lit(start) + rank).cast(id_type))
    shared_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded side, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    new_id = (F.lit(start) + F.col("_offset") + (F.col("_local") - F.col("_first")) + 1).cast(id_type)
    return numbered.withColumn(id_col, new_id).drop("_part", "_local", "_first", "_offset")
