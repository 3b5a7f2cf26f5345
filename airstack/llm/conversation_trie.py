"""Which beginnings conversations share, as a trie: a node for each distinct sequence of first turns.

A ROLLUP over columns that hold the first, second and further turns aggregates
all beginnings together; grouping_id tells how many turns each has.  Longer
conversations go on in further rows of such columns, keyed by the node that the
row before reached.  So any length takes one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstack.llm.texts import checkpointed

#: Turns in a row of the rolled-up table.
SLOTS = 8
TURNS = [f"turn_{slot}" for slot in range(SLOTS)]
#: A node is known by its depth and two 64-bit keys.
KEYS = ("key_1", "key_2")
NODE = ["depth", *KEYS]
#: Conversations that end at a node are joined in runs of so many ids (as a power of two).
RUN_BITS = 16


def mark(key: str, depth: Column, turn: Column) -> Column:
    """What a turn at a depth adds to a node's key."""
    return F.xxhash64(depth.cast("long"), turn, F.lit(key))


def turn_id(role: Column, text: Column) -> Column:
    """A digest of role and text, followed by the number of the text's characters."""
    return F.concat(F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))), F.encode(F.length(text).cast("string"), "utf-8"))


def chars_of(turn: Column) -> Column:
    return F.decode(F.substring(turn, 17, 20), "utf-8").cast("long")


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of SLOTS turns: conv_id, stretch, the keys and characters before it, its turns, and size and characters of the conversation."""
    text = lambda column: F.coalesce(column, F.lit(""))
    slim = turns.where("conv_id is not null").select("conv_id", "turn", turn_id(text("role"), text("text")).alias("id"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = slim.withColumn("depth", F.row_number().over(order)).withColumns(
        {**{key: F.coalesce(F.bit_xor(mark(key, F.col("depth"), F.col("id"))).over(before), F.lit(0).cast("long")) for key in KEYS},
         "chars_before": F.coalesce(F.sum(chars_of(F.col("id"))).over(before), F.lit(0).cast("long"))}).withColumns(
        {"n_turns": F.count("*").over(whole), "n_chars": F.sum(chars_of(F.col("id"))).over(whole)})
    slot = F.pmod(F.col("depth") - 1, F.lit(SLOTS))
    first = lambda column: F.max(F.when(slot == 0, F.col(column))).alias(column)
    rows = placed.groupBy("conv_id", F.expr(f"(depth - 1) div {SLOTS}").alias("stretch")).agg(
        *(first(c) for c in (*KEYS, "chars_before")), F.max("n_turns").alias("n_turns"), F.max("n_chars").alias("n_chars"),
        *(F.max(F.when(slot == number, F.col("id"))).alias(name) for number, name in enumerate(TURNS)))
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(slim.select("conv_id"), "conv_id", "left_anti")
    none = F.lit(0).cast("long")
    return rows.unionByName(silent.select("conv_id", *(none.alias(c) for c in ("stretch", *KEYS, "chars_before", "n_turns", "n_chars")),
                                          *(F.lit(None).cast("binary").alias(name) for name in TURNS)))


def node_key(key: str, turns: Column, reached: Column) -> Column:
    """The key after the first ``reached`` turns of a row."""
    marks = F.transform(turns, lambda turn, at: mark(key, F.col("stretch") * SLOTS + at + 1, turn))
    return F.aggregate(F.slice(marks, 1, reached), F.col(key), lambda done, one: done.bitwiseXOR(one))


def rolled_up(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of the conversations at each node, with level (turns reached in the row) and turns."""
    nodes = rows.sparkSession.sql(
        f"""SELECT stretch, {', '.join(KEYS)}, array({', '.join(TURNS)}) AS turns, {SLOTS} - bit_count(grouping_id()) AS level, {measures}
            FROM {{rows}} GROUP BY stretch, {', '.join(KEYS)}, ROLLUP ({', '.join(TURNS)})""", rows=rows)
    # Shorter conversations have no turn at deeper levels, and a later row starts at a node that the one before has.
    return nodes.where("if(level = 0, stretch = 0, get(turns, level - 1) is not null)").withColumn("depth", F.col("stretch") * SLOTS + F.col("level"))


def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the runs of each node, which come in order; only one run is held at a time."""
    node, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{c: pa.array([v], pa.int64()) for c, v in zip(NODE, node, strict=True)}, "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for row in range(batch.num_rows):
            at = tuple(batch[c][row].as_py() for c in NODE)
            if at != node:
                if node is not None:
                    yield done()
                node, digest = at, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(batch["ids"][row].as_py().encode())
    if node is not None:
        yield done()


def ends_of(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas."""
    last = rows.where(f"stretch = greatest(n_turns - 1, 0) div {SLOTS}")
    reached = (F.col("n_turns") - F.col("stretch") * SLOTS).cast("int")
    ends = last.select("conv_id", F.col("n_turns").alias("depth"), *(node_key(key, F.array(*TURNS), reached).alias(key) for key in KEYS))
    runs = ends.groupBy(*NODE, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(hash_runs, "depth long, key_1 long, key_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations (conv_id, turn, role, text), from the root at depth 0.

    conv_id is the smallest conversation that starts with the node's turns and, with
    depth, names the node; parent_conv_id is that of the node one turn shorter.  n_convs counts
    these conversations, n_children the nodes one turn longer, n_leaves the childless nodes from here on.
    saved_tokens are the characters that needn't be read again if shared beginnings are kept, from here on.
    ends_sha256 is a digest of the ids of conversations that end here.

    Turns are in order of ``turn``, null first, equal ones by content.  A null role
    or text is empty.  Rows without a conv_id are ignored, and repeated rows are turns of their own.
    ``conversations`` may name further conversations that have no turns.  Other columns are
    ignored; without any conversation there is no node.
    """
    rows = checkpointed(turn_rows(turns, turns if conversations is None else conversations))
    measures = """min(struct(conv_id, n_chars)) AS least, count(*) AS n_convs, max(n_turns) AS deepest, sum(n_chars) AS all_chars,
                  min(chars_before) AS chars_before"""
    shorter = F.greatest(F.col("level") - 1, F.lit(0))
    chars = F.aggregate(F.slice("turns", 1, shorter), F.col("chars_before"), lambda total, turn: total + chars_of(turn))
    nodes = checkpointed(rolled_up(rows, measures).select(
        "depth", *(node_key(key, F.col("turns"), F.col("level")).alias(key) for key in KEYS),
        *(node_key(key, F.col("turns"), shorter).alias(f"parent_{key}") for key in KEYS), "least.conv_id", F.col("least.n_chars").alias("n_chars"),
        "n_convs", (F.col("deepest") == F.col("depth")).cast("long").alias("leaf"), "all_chars", chars.alias("chars_before")))
    # A conversation owns the nodes where it is the smallest: those from some depth on.  So what the nodes below
    # a node add up to is what its conversations own, without the smallest one's own nodes above it.
    owners = checkpointed(nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "chars_before")).alias("top"), F.max("n_chars").alias("n_chars"), F.max("leaf").alias("leaf"))
                          .select("conv_id", F.col("top.chars_before").alias("above"), "leaf", (F.col("n_chars") - F.col("top.chars_before")).alias("owned")))
    below = rolled_up(rows.join(owners, "conv_id"), "sum(owned) AS owned, sum(leaf) AS n_leaves").select(
        "depth", *(node_key(key, F.col("turns"), F.col("level")).alias(key) for key in KEYS), "owned", "n_leaves")
    parent_key = [F.col(f"parent_{key}").alias(key) for key in KEYS]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *parent_key).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(key).alias(f"parent_{key}") for key in KEYS), F.col("conv_id").alias("parent_conv_id"))
    found = reduce(lambda df, other: df.join(other, NODE, "left"), (below, children, ends_of(rows)), nodes)
    found = found.join(parents, ["depth", *(f"parent_{key}" for key in KEYS)], "left").join(owners.select("conv_id", "above"), "conv_id")
    distinct = F.col("owned") - (F.col("chars_before") - F.col("above"))
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                        (F.col("all_chars") - F.col("n_convs") * F.col("chars_before") - distinct).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
