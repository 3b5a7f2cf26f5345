import os
import re
from collections import defaultdict

import pytest

from airstack.llm.mixing import mix, mix_documents, schedule, targets


def plain_targets(sizes):
    """Sources at their limit leave the rest to the others, again and again."""
    weights, total, full = [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), set()
    while True:
        left = total - sum(2 * sizes[i] for i in full)
        open_ = [i for i in range(len(sizes)) if i not in full]
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > 2 * sizes[i]}
        if not over:
            return [2 * sizes[i] if i in full else share[i] for i in range(len(sizes))]
        full |= over


def test_mix_of_a_table(spark, small):
    rows = spark.read.parquet(os.path.join(small, "documents.parquet")).collect()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    source = {r["doc_id"]: r["source"] for r in rows}
    names = sorted(set(source.values()), key=lambda s: (s is None, s or ""))
    sums = [sum(size[i] for i in size if source[i] == name) for name in names]
    wanted = dict(zip(names, plain_targets(sums)))
    found, taken = mix_documents(spark, small).collect(), defaultdict(int)
    assert {r["doc_id"]: r["size"] for r in found} == size
    for r in found:
        name = source[r["doc_id"]]
        taken[name] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["source_size"] == sums[names.index(name)] and r["target"] == pytest.approx(wanted[name])
    assert all(abs(taken[name] - wanted[name]) <= 1 for name in names)
    assert sorted(map(tuple, mix_documents(spark, small).collect())) == sorted(map(tuple, found))


def test_every_stretch_of_the_schedule_has_the_target_shares(spark):
    slots = [r["source_no"] for r in schedule(spark, [100_000, 50_000, 25_000], [60_000, 30_000, 10_000], 100).orderBy("slot").collect()]
    assert len(slots) == 1000
    for at in range(0, 1000, 100):
        assert [slots[at:at + 100].count(i) for i in range(3)] == pytest.approx([60, 30, 10], abs=4)


def test_odd_rows(spark):
    rows = [(1, "a", 0), (2, None, 500), (3, "b", None), (4, "c", 10_000), (4, "c", 10_000), (5, "", 3), (6, "é", 7), (None, "c", 5)]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)
    assert sum(r["taken"] for r in found) == pytest.approx(1.5 * sum(r[2] or 0 for r in rows), abs=5)
    assert mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    assert targets([0, 10], [3, 1], 15) == [0.0, 15.0]


def test_columns_with_any_name_stay(spark):
    names = ["source_no", "before", "first_word", "place", "stretch", "block", "slot", "words", "row", "in_stretch"]
    rows = spark.createDataFrame([(i, "ab"[i % 2], 3000, *names) for i in range(4)], "doc_id long, source string, size long, " + ", ".join(f"{n} string" for n in names))
    found = mix(rows)
    assert found.columns == [*rows.columns, "source_size", "target", "taken"]
    assert found.select(rows.columns).exceptAll(rows).isEmpty() and found.count() == 4
