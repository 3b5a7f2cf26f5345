import os

from airstack.llm.language import identify, identify_documents, train


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    found = identify_documents(spark, folder).collect()
    assert len(found) == len(truth)
    held_out = [r for r in found if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts_and_nothing_to_learn_from(spark, docs):
    english, german = "the cat and the dog sat on the mat", "der Hund und die Katze saßen auf der Matte"
    rows = [(english, "en"), (german, "de"), (english, "en"), (None, "en"), ("123", "de"), ("word", None)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    table = docs(enumerate([None, "", "12 ½²①!?", english, german, english * 5000, "x"])).withColumnRenamed("source", "score").withColumnRenamed("n_chars", "identified")
    found = {r["doc_id"]: r for r in identify(table, model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert found[0]["score"] == 0 and found[6]["lang_pred"] in ("en", "de")
    assert {r["lang_pred"] for r in identify(table, train(spark.createDataFrame([], "text string, lang string"))).collect()} == {"und"}
    assert identify(docs([]), model).count() == 0
