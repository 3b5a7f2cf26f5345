from pyspark.sql import functions as F

from airstack.llm.line_chunks import drop_repeated_passages, lines_of

LONG = "A passage of many words that several texts share, " * 6
PASSAGE = "\n".join(f"Line {i} of a passage that stands in several texts of the corpus." for i in range(12))


def cleaned(table):
    return {r["doc_id"]: r["text"] for r in drop_repeated_passages(table).collect()}


def test_lines_make_up_the_text(docs):
    texts = ["", "\n", "one", "\n\na\n", PASSAGE, f"x\n{LONG}\ny", "a\r\nb"]
    for r in docs(enumerate(texts)).select("text", lines_of(F.col("text")).alias("parts")).collect():
        assert "\n".join(r["parts"]) == r["text"]


def test_later_copies_of_a_passage_go(docs):
    texts = {1: f"first\n{LONG}\nown words", 2: f"another start\nand line\n{LONG}", 3: f"{LONG}\nend", 4: f"head\n{PASSAGE}\ntail", 5: f"other\nlines\nbefore\n{PASSAGE}\nafter",
             6: "short line\nlast", 7: "short line\nlast"}
    found = cleaned(docs(texts.items()))
    assert found == texts | {2: "another start\nand line", 3: "end", 5: "other\nlines\nbefore\nafter"}


def test_passages_of_short_lines_go_as_a_whole(docs):
    """Whatever the length of their lines, the blank lines in them and the lines around them."""
    texts, left = {}, {}
    for n, (lines, width) in enumerate([(2, 60), (6, 60), (100, 65), (100, 30), (80, 3), (3, 199), (9, 250)]):
        shared = [f"{n}{i:02}".ljust(width, "abcdefg"[n]) for i in range(lines)]
        for gap in (1, 2):
            passage, at = ("\n" * gap).join(shared), 100 * n + 10 * gap
            texts |= {at: passage, at + 1: f"above {at}\n{passage}\nbelow {at}", at + 2: f"over {at}\n\n{passage}\n\nunder {at}", at + 3: passage + "\n", at + 4: "\n" + passage}
            left |= {at + 1: f"above {at}\nbelow {at}", at + 2: f"over {at}\n\nunder {at}", at + 3: ""}
    found = cleaned(docs(texts.items()))
    assert {i: found[i] for i in left} == left
    assert not any(found[i].strip() for i in found if i % 10 == 4)


def test_copies_within_a_text(docs):
    """Of a passage that follows itself one stays, and lines that take turns keep their first passage."""
    turns = "\n".join(["one side", "other side"] * 40)
    found = cleaned(docs([(1, f"{PASSAGE}\n{PASSAGE}\n{PASSAGE}\nend"), (2, turns)]))
    assert found[1] == f"{PASSAGE}\nend" and turns.startswith(found[2]) and 100 <= len(found[2]) < 200


def test_odd_rows(docs):
    table = docs([(1, None), (2, ""), (3, LONG), (3, LONG), (4, LONG), (None, LONG + "x"), (5, LONG + "x"), (6, f"{LONG}y\n{LONG}y"), (7, "a\n" * 50_000)])
    found = drop_repeated_passages(table.withColumnRenamed("lang", "removed_chars")).collect()
    n = len(LONG)
    assert sorted((r["doc_id"] or 0, len(r["text"] or ""), r["removed_chars"]) for r in found) == [
        (0, n + 1, 0), (1, 0, 0), (2, 0, 0), (3, n, 0), (3, n, 0), (4, 0, n), (5, 0, n + 1), (6, n + 1, n + 2), (7, 100_000, 0)]
    assert drop_repeated_passages(docs([])).count() == 0


def test_columns_with_any_name_stay(docs):
    table = docs([(1, LONG), (2, f"x\n{LONG}")]).withColumns({name: F.lit(name) for name in ("cut_key", "cut_places", "CUT_VERSION", "hash", "key", "at")})
    found = drop_repeated_passages(table)
    assert found.columns == [*table.columns, "removed_chars"] and {r["text"] for r in found.collect()} == {LONG, "x"}
    assert found.where("cut_key = 'cut_key' and key = 'key'").count() == 2


def test_what_only_one_class_shares_stays(docs, spark):
    classes = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "key long, class long")
    table = docs([(1, LONG), (2, f"x\n{LONG}"), (3, f"{PASSAGE}\ny"), (4, f"z\n{PASSAGE}"), (None, LONG + "w")])
    found = {r["doc_id"]: r["text"] for r in drop_repeated_passages(table, classes=classes).collect()}
    assert found[1] == LONG and found[2] == f"x\n{LONG}" and found[None] == LONG + "w"
    assert sorted([found[3] == f"{PASSAGE}\ny", found[4] == f"z\n{PASSAGE}"]) == [False, True]


def test_texts_are_shuffled_once(docs):
    """Chunks are compared without their texts, and only the last join moves whole texts."""
    plan = drop_repeated_passages(docs([(1, LONG), (2, f"x\n{LONG}")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "digest" in plan and "chunk" not in plan
