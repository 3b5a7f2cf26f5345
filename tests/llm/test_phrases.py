import os
import re
import time
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from airstack.llm.double_array import DoubleArray
from airstack.llm.phrases import collocations, collocations_of_documents


def plain(rows, at_least, first):
    """The phrases straight from their definition, by counting all word runs."""
    out = []
    texts = {}
    for lang, text in rows:
        texts.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang in sorted(texts):
        f, n = Counter(), 0
        for text in texts[lang]:
            lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        covered = {q[i:i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i:i + k]]}
        rows_of = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows_of.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows_of)[:first], 1)]
    return out


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_documents_of_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    expected = plain(rows, 100, 2000)
    assert expected and rows_of(collocations_of_documents(spark, folder)) == expected


def test_odd_texts_and_several_passes(spark):
    """The texts are made up for this test."""
    texts = [None, "", " .\t", "New York, new\tYORK", "new york city. new york", "a a a a a", "é x é x é x", "new\nyork", "of the of the of the",
             "b a a a", "x" * 100_000 + " y", "the end of the", "of the new york"]
    rows = [(lang, text) for lang in (None, "und", "en", "🙂") for text in texts] + [("en", "word of the " * 20_000)]
    table = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as score", "2 as words")
    expected = plain(rows, 2, 7)
    for part in (1_000_000, 5):
        assert rows_of(collocations(table, at_least=2, first=7, part=part)) == expected
    assert collocations(table.limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 10**12 + 1
    exact = spark.range(1).selectExpr(f"(cast(1000 as decimal(4,0)) * cast({big} as decimal(17,0)) * cast({big * 10} as decimal(17,0))) div (cast({big} as decimal(17,0)) * cast({big + 6} as decimal(17,0))) v")
    assert exact.first()["v"] == 1000 * big * big * 10 // (big * (big + 6))


@given(st.dictionaries(st.tuples(st.integers(5, 40), st.integers(1, 60)), st.integers(1, 10**6), max_size=200))
def test_double_array_is_a_dictionary(edges):
    keys = sorted(edges)
    trie = DoubleArray.of(*(np.array(c, np.int64) for c in (*zip(*keys), [edges[k] for k in keys]))) if keys else DoubleArray.of(*[np.empty(0, np.int64)] * 3)
    states, words = (a.ravel() for a in np.meshgrid(np.arange(1, 45), np.arange(1, 70)))
    assert trie.step(states, words).tolist() == [edges.get((int(s), int(w)), 0) for s, w in zip(states, words, strict=True)]


def test_many_edges_are_placed_quickly():
    """Common words precede and follow thousands of others, which must not slow down the building of a trie."""
    rng = np.random.default_rng(1)
    states, words = (rng.permutation(60_000)[np.minimum(rng.zipf(1.3, 600_000), 60_000) - 1] + 1 for _ in range(2))
    edges = np.unique((states << 32) + words)
    states, words, targets = edges >> 32, edges & 0xFFFFFFFF, np.arange(1, len(edges) + 1)
    begun = time.process_time()
    trie = DoubleArray.of(states, words, targets)
    assert time.process_time() - begun < 10
    assert (trie.step(states, words) == targets).all()
    assert not trie.step(states, words + 60_000).any()
