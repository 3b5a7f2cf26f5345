import os

from airstack.llm.toxicity import Lexicon, rate, score_documents, score_texts, train


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    found = score_documents(spark, folder).collect()
    held_out = [(r["predicted"], toxic[r["doc_id"]]) for r in found if r["held_out"] and toxic.get(r["doc_id"]) is not None]
    caught = sum(p and t for p, t in held_out)
    assert caught >= 0.85 * sum(t for _, t in held_out)
    assert caught >= 0.95 * sum(p for p, _ in held_out)
    assert len(found) == 10_000 and all(0 <= r["score"] <= 1 for r in found)


def test_disguised_words_exceptions_and_longer_words():
    """The insults are made up for this test."""
    automaton = Lexicon().automaton()
    bad = ["You idiot!", "1D10T", "ѕtuріd", "what a l0ser", "(trash)", "TRASH###"]
    fine = ["", "trashy idiotically", "the trash can", "A class clown", "guinea pig", "7rash bin", "closer", "42"]
    assert all(rate(text, automaton) > 0 for text in bad)
    assert not any(rate(text, automaton) for text in fine)
    assert 0 < rate("word " * 2000 + "idiot", automaton) < rate("idiot", automaton)


def test_null_and_empty_texts_and_missing_labels(spark, docs):
    lexicon = train(spark.createDataFrame([("some text", 0), (None, 1)], "text string, toxic int"))
    table = docs([(1, None), (2, ""), (3, "idiot"), (3, "idiot"), (4, "plain " * 100_000)]).withColumnRenamed("lang", "score")
    found = [(r["doc_id"], r["predicted"]) for r in score_texts(table, lexicon).collect()]
    assert sorted(found) == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    assert score_texts(docs([]), lexicon).count() == 0
