import os
import re
from collections import Counter

from airstack.llm.repetition import judge_documents, judge_repetition


def plain(text):
    """The counts, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, again = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            again |= set(range(i, i + 8))
    lines = (text or "").split("\n")
    repeated = sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), repeated, len(again), failed


def counts(row):
    return tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))


def test_counts_of_a_table(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    found = judge_documents(spark, small).collect()
    assert {r["doc_id"]: counts(r) for r in found} == {i: plain(text) for i, text in texts.items()}
    assert not any(r["base_failed"] and r["kept"] for r in found)


def test_odd_texts(docs):
    run = "one two three four five six seven eight "
    texts = [None, "", " \t\n", "word", run * 3, run + "x " + run, "a\nb\na\n\n \n \na", "é🙂 " * 40, "\u00a0\x1c " * 3, "#*$%&|<>", run * 3, run[:-7] * 2,
             " ".join(f"w{i}" for i in range(50_000))]
    table = docs(enumerate(texts)).withColumnRenamed("lang", "kept")
    found = {r["doc_id"]: r for r in judge_repetition(table).collect()}
    assert {i: counts(r) for i, r in found.items()} == {i: plain(text) if i != 12 else (50_000, found[12]["word_chars"], 0, 0, 0, False) for i, text in enumerate(texts)}
    assert found[12]["kept"] and not found[4]["kept"] and not found[0]["kept"]
    assert judge_repetition(docs([])).count() == 0
