import hashlib
import os
import re

from airstack.llm.benchmark_leaks import check_documents, find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts, items):
    """Words, hit words and items of each text, window by window."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for length in {len(window) for window in windows}:
            for at in range(len(words) - length + 1):
                if (window := tuple(words[at:at + length])) in windows:
                    hit |= set(range(at, at + length))
                    found |= windows[window]
        out.append((len(words), len(hit), sorted(str(item) for item in found if item is not None)))
    return out


def test_documents_of_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    expected = {r["doc_id"]: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
                for r, (n, hit, found) in zip(docs, plain([r["text"] for r in docs], items), strict=True)}
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in check_documents(spark, folder).collect()}
    assert found == expected and any(row[-1] for row in found.values())


def test_odd_texts_and_several_automatons(spark, docs):
    """Texts and items are made up for this test."""
    ten = "Eins zwei Drei vier fünf sechs sieben acht neun zehn"
    items = [(1, ten + " elf"), (2, "Short, item!"), (3, None), (4, " .,"), (None, "nobody's words"), (1, ten + " elf"), (12, "a a"), (13, "🙂 é")]
    texts = [None, "", "...", ten, "x " + ten.upper().replace("Ü", "ü") + " elf, zwölf", ten[:-1], "short item short  ITEM", "xshort item shorts item", "Nobody s-words",
             "a a a", "x 🙂--É 🙂 é 🙂 é", "long " * 200_000 + "short item", "short\x00item", "a a a"]
    table = docs(enumerate(texts)).withColumnRenamed("lang", "n_hit").withColumnRenamed("source", "items")
    made = spark.createDataFrame(items, "item_id long, text string")
    expected = dict(enumerate(plain(texts, items)))
    for part_chars in (1_000_000, 40):
        found = {r["doc_id"]: r for r in find_leaks(table, made, part_chars=part_chars).collect()}
        assert {i: (r["n_words"], r["n_hit"], r["leaked_items"]) for i, r in found.items()} == expected
        covered = {i: [texts[i][s["start"]:s["end"]] for s in r["leaked_spans"]] for i, r in found.items()}
        assert covered[4] == [texts[4][2:-7]] and covered[11] == ["short item"] and covered[3] == [ten] and covered[0] == []
        assert all(r["contaminated"] == (r["n_hit"] > 0) for r in found.values())
    assert find_leaks(docs([]), made).count() == 0
    assert find_leaks(table, made.limit(0)).where("contaminated").isEmpty()
