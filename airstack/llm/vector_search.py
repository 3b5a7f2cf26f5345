"""Exact top-k search by inner product with MaxScore.

Each dimension is a term, and its postings hold the vectors' components.  For
a query, a term's bound is the most it can add to any vector's score.  Terms
whose bounds together can't reach the score of the k-th best hit so far are
non-essential: vectors are first scored on the essential terms, and the others
are probed only for vectors that can still get among the best.

Vectors lie in shards, queries in blocks.  Every block meets every shard in a
task of its own, and the hits of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Memory for the vectors of a shard, and for the queries of a block.  Every vector is sent once to each block
#: and every query to each shard, so both are as large as a task can hold.
SIDE_BYTES = 32 * 1024 * 1024
#: Smaller tables are cut finer, into about so many tasks, but not into shards of fewer rows than one step.
TASKS = 64
#: Vectors scored between two looks at the bar.
STEP_ROWS = 2048


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    rows = vectors.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.float64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def best_hits(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, bounds: tuple[np.ndarray, np.ndarray],
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard, ties to the smaller id, without the query's own."""
    most = np.maximum(query * bounds[0], query * bounds[1])
    order = np.argsort(-most, kind="stable")
    # What the terms from each place on can still add: the tail of the sum of bounds.
    left = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
    hits, scores, bar = np.empty(0, np.int64), np.empty(0), -math.inf
    for at in range(0, len(ids), STEP_ROWS):
        some = np.arange(at, min(at + STEP_ROWS, len(ids)))
        done, total = 0, np.zeros(len(some))
        # Essential terms come first; then others are probed, twice as many each time, while a vector is competitive.
        # Even the empty tail reaches a bar of 0 or less; then every term is scored.
        until = len(order) if bar == -math.inf else min(len(order), max(1, int(np.searchsorted(-left, -bar, side="right"))))
        while done < len(order) and len(some):
            terms = order[done:until]
            total = total + postings[np.ix_(terms, some)].T @ query[terms]
            done, until = until, min(len(order), 2 * until)
            open_ = total + left[done] >= bar
            some, total = some[open_], total[open_]
        other = ids[some] != own
        hits, scores = np.concatenate([hits, ids[some][other]]), np.concatenate([scores, total[other]])
        best = np.lexsort((hits, -scores))[:k]
        hits, scores = hits[best], scores[best]
        bar = scores[-1] if len(scores) == k else -math.inf
    return hits, scores


def shard_search(k: int):
    """A grouped function: the k best hits of each query of a block within one shard."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and vectors.num_rows:
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (queries, vectors))
            order = np.argsort(vectors["id"].to_numpy(), kind="stable")
            ids, postings = vectors["id"].to_numpy()[order], np.ascontiguousarray(matrix(vectors["vector"], width)[order].T)
            bounds = (postings.max(axis=1), postings.min(axis=1)) if width else (np.empty(0), np.empty(0))
            for own, query in zip(queries["id"].to_numpy(), matrix(queries["vector"], width), strict=True):
                hits, scores = best_hits(query, own, ids, postings, bounds, k)
                found.append((np.full(len(hits), own), hits, scores))
        return pa.table({name: np.concatenate([part[i] for part in found]).astype(np.int64)
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    return search


def parts(vectors: int, queries: int, width: int) -> tuple[int, int]:
    """How many shards and blocks to make of so many vectors and queries."""
    rows = max(1, SIDE_BYTES // (8 * max(1, width)))
    blocks = max(1, math.ceil(queries / rows))
    finer = min(math.ceil(TASKS / blocks), math.ceil(vectors / STEP_ROWS))
    return max(1, math.ceil(vectors / rows), finer), blocks


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Both tables have an ``id`` and a ``vector`` of whole numbers; scores are
    exact up to 2^53.  Rows with a null id, a null vector or a null component
    take no part.  Ties go to the smaller id, a vector of fewer dimensions has
    zeros in the others, and rows that repeat an id and vector count once.
    """
    usable = lambda df: df.select("id", "vector").where(
        "id is not null and vector is not null and not exists(vector, x -> x is null)").distinct()
    queries, vectors = usable(queries), usable(vectors)
    (n_vectors, width), (n_queries, _) = (df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for df in (vectors, queries))
    shards, blocks = parts(n_vectors, n_queries, width)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumns({"block": part(blocks), "shard": every(shards)})
    right = vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    hits = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
            .applyInArrow(shard_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = vectors.select(F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("id % 50 = 0"), vectors)
