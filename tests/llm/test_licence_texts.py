from airstack.llm.licence_texts import LICENCES, NOTICES, TERMS_END, full_licences
from airstack.llm.licences import find_licences


def test_full_texts_are_known_with_and_without_advice_on_use(spark, docs):
    texts = dict(full_licences()[::-1])
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "CC0-1.0"} <= set(texts)
    copies = [(name, " ".join(text.split())) for name, text in texts.items()] + [("GPL-3.0", texts["GPL-3.0"].split(TERMS_END)[0])]
    copies.append((None, texts["GPL-3.0"].replace("free", "costly", 1)))
    known = [spark.createDataFrame(rows, "licence string, text string") for rows in (LICENCES, NOTICES)]
    found = find_licences(docs(enumerate(text for _, text in copies)), *known).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == dict(enumerate(name for name, _ in copies))
