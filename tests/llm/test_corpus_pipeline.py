import hashlib
import os

from pyspark.sql import functions as F

import corpus_pipeline
from airstack.llm.near_duplicates import near_duplicates
from airstack.llm.toxicity import learn_from, score_texts


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark, small, tmp_path):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = kept[name] = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[:5] == before.columns[:5] and docs.select("doc_id").exceptAll(before.select("doc_id").distinct()).distinct().join(
            before, "doc_id", "left_anti").isEmpty()
    lexicon = learn_from(spark.read.parquet(os.path.join(small, "documents.parquet")), spark.read.parquet(os.path.join(small, "labels.parquet")))
    assert score_texts(kept["toxicity"], lexicon).where("predicted = 1").isEmpty()
    assert near_duplicates(kept["near duplicates"]).where("not kept").isEmpty()
    assert kept["sentencepiece"].where(F.size("piece_ids") == 0).isEmpty()
    assert kept["sentencepiece"].groupBy("doc_id").count().where("count > 2").isEmpty()


def test_documents_without_an_id_stay_in_the_mix(spark, small):
    rows = [(i or None, f"some words of text {i}", "en", "a", 20) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    assert "some words of text 0" in {r["text"] for r in corpus_pipeline.mix_sources(spark, docs, small).collect()}


def test_odd_rows(spark, small):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "some words here", None, "a", None), (3, "some words here", None, "a", None), (4, "\n", "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small)
        assert found.columns == docs.columns
        assert stage(spark, docs.limit(0), small).count() == 0
        found.collect()


def test_edited_copies_leave_one_whole_document(spark, small, tmp_path):
    """The texts are made up for this test."""
    word = lambda *at: hashlib.md5(str(at).encode()).hexdigest()[:7]
    line = lambda *at: " ".join(word(*at, i) for i in range(20))
    shared = [line("shared", i) for i in range(5)]
    texts = {i: [line(i, j) for j in range(20)] for i in range(1, 7)}
    texts[5] += shared
    texts[6] = texts[6][:10] + shared + texts[6][10:]
    copies = {i + 100: [text + " edited" if j in (3, 9, 15) else text for j, text in enumerate(lines)] for i, lines in texts.items()}
    rows = [(i, "\n".join(lines), "en", "a", 1) for i, lines in [*texts.items(), *copies.items(), (1, texts[1]), (None, texts[2][:1]), (None, ["other words"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    corpus_pipeline.drop_passages(spark, docs, small).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, small).collect()]
    texts[6] = [text for text in texts[6] if text not in shared]
    assert sorted(row for row in found if row[0]) == [(i, "\n".join(lines)) for i, lines in texts.items()]
    assert (None, "other words") in found


def test_run_as_a_whole(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert found.columns[-1] == "piece_ids" and found.where("size(piece_ids) = 0").isEmpty()
    assert 0 < found.select("doc_id").distinct().count() < spark.read.parquet(os.path.join(small, "documents.parquet")).count()
