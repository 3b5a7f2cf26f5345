"""Prepare a corpus for training: drop toxic texts and repeated passages, keep one of each near copy, mix sources, tokenize.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstack.llm.line_chunks import drop_repeated_passages
from airstack.llm.mixing import mix
from airstack.llm.near_duplicates import near_duplicates
from airstack.llm.piece_codec import default_model, encode_texts
from airstack.llm.texts import checkpointed, word_count
from airstack.llm.toxicity import learn_from, score_texts
from airstack.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score stays under 0.5; null and empty texts do, and equal rows are judged alike."""
    lexicon = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_texts(docs, lexicon).where("predicted = 0").select(docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else in them go.

    What only near copies of one document share stays, so that the next stage
    still sees them as copies.  Null and empty texts stay as they are, and equal rows are near copies.
    """
    classes = near_duplicates(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("class"))
    cut = drop_repeated_passages(docs, classes=checkpointed(classes)).where(r"removed_chars = 0 or text rlike '\\S'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, and one row of those that share an id.

    Texts without words and documents without an id are in no class and stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = checkpointed(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(*docs.columns))
    one_of_each = kept.join(repeated, "doc_id").withColumn("place", first).where("place = 1").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one_of_each)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix in whole documents: each as often as the words taken from it fill it, to the nearest whole number.

    Texts without words go.  A document without an id is known by its content.
    """
    name = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("source", "text"))
    sizes = checkpointed(docs.select(name.alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    times = mix(sizes).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("times")).where("times > 0")
    # An id that repeats is looked up once, so its rows don't multiply.
    copies = times.groupBy("doc_id").agg(F.max("times").alias("times")).select(
        F.col("doc_id").alias("copied"), F.explode(F.sequence(F.lit(1), F.col("times")))).select("copied")
    return docs.join(copies, name == F.col("copied")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the piece ids of their texts; null and empty texts have none."""
    return encode_texts(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_passages),
    ("near duplicates", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
