import math
import os

from pyspark.sql import functions as F

from airstack.llm import vector_search
from airstack.llm.vector_search import nearest_vectors, top_k


def plain(queries, vectors, k):
    """All inner products, sorted."""
    out = []
    for i, q in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in vectors.items() if j != i)[:k]
        out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    return sorted(out)


def test_best_matches_of_a_table(spark, small, monkeypatch):
    monkeypatch.setattr(vector_search, "parts", lambda vectors, queries, width: (math.ceil(vectors / 100), math.ceil(queries / 3)))
    monkeypatch.setattr(vector_search, "STEP_ROWS", 16)
    rows = spark.read.parquet(os.path.join(small, "embeddings.parquet")).collect()
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in rows}
    queries = {i: v for i, v in vectors.items() if i % 50 == 0}
    assert sorted(map(tuple, nearest_vectors(spark, small).collect())) == plain(queries, vectors, 5)


def test_copies_of_a_billion_vectors():
    """Few blocks and shards for large tables, and work for all cores on small ones."""
    shards, blocks = vector_search.parts(10**9, 2 * 10**7, 64)
    assert blocks <= 310 and shards <= 16_000
    assert vector_search.parts(100_000, 2_000, 64) == (49, 1)
    assert vector_search.parts(0, 0, 0) == (1, 1)


def test_queries_without_a_positive_score_in_a_large_shard(spark):
    """Zero vectors and vectors that point away from all others, among more than are scored in one step."""
    n = vector_search.STEP_ROWS + 500
    vectors = {i: [1 + i % 7, 1 + i % 5, 1 + i % 3] for i in range(n)} | {n: [0, 0, 0], n + 1: [-1, -2, -3]}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    queries = {i: vectors[i] for i in (n, n + 1)}
    assert sorted(map(tuple, top_k(table.where(F.col("id") >= n), table).collect())) == plain(queries, vectors, 5)


def test_ties_short_vectors_and_rows_that_take_no_part(spark):
    schema = "id long, vector array<long>, note string"
    rows = [(i, [1, -2, 3], "copy") for i in range(30, 0, -1)] + [(40, [1], ""), (41, [], ""), (42, None, ""), (None, [9, 9, 9], ""), (43, [9, None, 9], ""), (5, [1, -2, 3], "")]
    table = spark.createDataFrame(rows, schema)
    vectors = {i: (v + [0, 0, 0])[:3] for i, v, _ in rows if i and v is not None and None not in v}
    assert sorted(map(tuple, top_k(table.where(F.col("id").isin(3, 40, 41, 42)), table, 4).collect())) == plain(
        {i: vectors[i] for i in (3, 40, 41)}, vectors, 4)
    assert len(top_k(table.where("id = 1"), table.where("id < 3"), 5).collect()) == 1
    assert top_k(table.limit(0), table, 5).count() == 0
    assert top_k(table, table.limit(0), 5).count() == 0
