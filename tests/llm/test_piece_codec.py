import os

import pytest
import sentencepiece

from airstack.llm.piece_codec import decoder, default_model, encode_texts

TEXTS = ["", None, " ", "a", "a ", "  two  spaces ", "tab\tand\nline \n", "\u2581marked \u2581", "x" * 5000, "naïve 日本語 🙂 \u0000 e\u0301",
         "    def f(x):\n        return x   # <s> </s> <unk>", "a", "<0x0A>", "\ufb01 \u212b"]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_and_texts_are_those_of_the_library(spark, docs, small, model):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(os.path.join(small, "documents.parquet")).select("text").collect()]
    table = encode_texts(docs(enumerate(texts)), default_model())
    found = {r["doc_id"]: r for r in table.withColumn("back", decoder(default_model())("piece_ids")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert found[i]["piece_ids"] == ids
        assert found[i]["back"] == model.decode(ids)


def test_empty_table_and_a_column_of_the_same_name(spark, docs):
    table = docs([(1, "some text")]).withColumnRenamed("n_chars", "piece_ids")
    assert encode_texts(table, default_model()).columns.count("piece_ids") == 1
    assert encode_texts(docs([]), default_model()).count() == 0
