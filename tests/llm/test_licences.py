import textwrap

from airstack.llm.licence_texts import ISC, LICENCES, MIT, NOTICES, ZLIB
from airstack.llm.licences import find_licences


def scan(spark, table):
    known = [spark.createDataFrame(rows, "licence string, text string") for rows in (LICENCES, NOTICES)]
    return sorted((r["doc_id"] or 0, r["licence"], r["named"]) for r in find_licences(table, *known).collect())


def test_copies_of_licences_and_sentences_that_name_them(spark, docs):
    """The owners of these works are made up."""
    texts = {1: f"Copyright (c) 2020 A. Person\nAll rights reserved.\n\n{MIT.upper()}", 2: " ".join(ISC.replace(",", "").split()), 3: MIT + "\nAnd one more rule.",
             4: "Some prose.\nReleased under the MIT Licence.\nLicensed under CC BY-NC 4.0.\nreleased  under the MIT license", 5: ZLIB.replace("acknowledgment", "acknowledgement"),
             6: "The licensed driver was released under the bridge.", 7: "This work is licensed under the GNU General Public License, version 3."}
    assert scan(spark, docs(texts.items())) == [
        (1, "MIT", []), (2, "ISC", []), (3, None, []), (4, None, ["CC-BY-NC-4.0", "MIT"]), (5, "Zlib", []), (6, None, []), (7, None, ["GPL-3.0"])]


def test_every_licence_however_its_lines_break(spark, docs):
    """The owners of these works are made up."""
    texts, expected = {}, []
    for licence, text in LICENCES:
        paragraphs = [" ".join(part.split()) for part in text.split("\n\n")]
        copies = ["\n\n".join(textwrap.fill(part, width) for part in paragraphs) for width in (60, 72, 80, 100, 10**6)]
        copies = [f"Copyright (c) 2019-2020, A. Person <a@example.org>\nCopyright 2021 Some Company\nAll rights reserved.\n\n{copy}" for copy in copies]
        copies += [" ".join(copies[0].split()), "© A. Person " + " ".join(paragraphs), f"Copyright Andrew Person\n\n{text}"]
        for copy in copies:
            expected.append((len(texts), licence))
            texts[len(texts)] = copy
    texts[len(texts)] = MIT.replace("COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, ", "")
    assert [row[:2] for row in scan(spark, docs(texts.items()))] == [*expected, (len(texts) - 1, None)]


def test_owners_at_any_length(spark, docs):
    """The owners of these works are made up."""
    texts = {size: f"Copyright (c) 2020 {'Some Person, ' * (size // 13)}\n\n{MIT}" for size in (50, 500, 5_000, 500_000)}
    texts[1] = "Copyright 2020 Some Person\n" + "A story. " * 50
    assert scan(spark, docs(texts.items())) == [(1, None, []), *((size, "MIT", []) for size in sorted(texts)[1:])]


def test_odd_rows(spark, docs):
    table = docs([(1, None), (2, ""), (3, "Copyright 2020 Nobody"), (4, MIT), (4, MIT), (5, "word\n" * 50_000)])
    assert scan(spark, table) == [(1, None, []), (2, None, []), (3, None, []), (4, "MIT", []), (4, "MIT", []), (5, None, [])]
    assert scan(spark, docs([])) == []
