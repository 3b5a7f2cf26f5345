import os
import random
import re

import pytest

from airstack.llm import near_duplicates as nd
from airstack.llm.components import connected_components


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def plain(texts, n, percent=80):
    """Every pair compared: set size and smallest connected id of each text."""
    sets = {i: shingle_set(text, n) for i, text in texts.items()}
    label = {i: i for i in texts}
    find = lambda i: i if label[i] == i else find(label[i])
    ids = sorted(texts)
    for at, i in enumerate(ids):
        for j in ids[at + 1:]:
            small, large = sorted((len(sets[i]), len(sets[j])))
            if small and 100 * small >= percent * large and find(i) != find(j):
                shared = len(sets[i] & sets[j])
                if 100 * shared >= percent * (small + large - shared):
                    a, b = sorted((find(i), find(j)))
                    label[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def found(table, **options):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in nd.near_duplicates(table, **options).collect()}


def test_classes_of_a_table(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert found(documents, words=4) == plain(texts, 4)


@pytest.mark.parametrize("members", [512, 25])
def test_large_family_of_edited_copies(spark, docs, monkeypatch, members):
    """Copies drift from their original, so many are linked only through others, also across blocks."""
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(nd, "SLICE_MEMBERS", 4 * members)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(240):
        words = list(base)
        for _ in range(draw.randrange(0, 22)):
            words[draw.randrange(200)] = f"n{draw.randrange(10**6)}"
        texts[i] = " ".join(words)
    assert found(docs(texts.items()), words=4) == plain(texts, 4)


def test_odd_texts(docs):
    texts = {1: None, 2: "", 3: " \n", 4: "Two words", 5: "two  WORDS\n", 6: "two", 7: "É a b c d e", 8: "é a b c d e", 9: "x " * 40_000, 10: "x x x x x x"}
    assert found(docs(texts.items())) == plain(texts, 5)
    rows = nd.near_duplicates(docs([(7, "a b c"), (7, "a b c"), (None, "a b c"), (3, "a b c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in rows)[1:] == [(3, 3, True), (7, 3, False), (7, 3, False)]
    assert nd.near_duplicates(docs([])).count() == 0


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 500) for i in range(200, 230)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in [*range(200, 230), 500]}, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_lower_similarities_find_their_links(docs):
    """Pairs of texts with a similarity of 0.62."""
    texts = {}
    for n in range(20):
        shared = [f"w{n}x{i}" for i in range(310)]
        texts |= {2 * n + side: " ".join(shared + [f"own{n}s{side}x{i}" for i in range(93)]) for side in (0, 1)}
    found = nd.near_duplicates(docs(texts.items()), percent=60).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in texts}
