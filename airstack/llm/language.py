"""Language identification with a string kernel.

Two texts are alike as far as the same character n-grams are present in both:
the kernel is the number of shared n-grams of one to three characters over the
root of the product of both numbers.  Landmark texts stand for the whole
training set (Nystroem's method); kernel ridge regression learns one score for
each language, and texts are scored in batches by matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstack.llm.texts import fold_of, on_texts, text_blocks, unused_name

#: n-gram lengths that the kernel blends.
SPECTRUM = (1, 2, 3)
#: Training rows for each language, the longest text among them, and landmarks for each language.
SAMPLE_ROWS, SAMPLE_CHARS, LANDMARKS = 400, 20_000, 40
#: Parts of a language that are ranked apart.
PARTS = 64
#: n-grams that the landmarks keep: those present in most of them, up to so many.
FEATURES = 4096
RIDGE = 0.1
#: How fast the score falls as two languages come closer.
SHARPNESS = 6.0
UNKNOWN = "und"
#: Letters, and numerals such as ½ that are no digits either.
LETTER_LIKE = re.compile(r"[^\W\d_]")
SLOT_BITS = 20


def grams(text: str) -> np.ndarray:
    """Hashes of the n-grams of a lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    rolled, out = np.zeros(len(codes), np.uint64), []
    for n in range(1, max(SPECTRUM) + 1):
        rolled = rolled[: max(0, len(codes) - n + 1)] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(1)
        if n in SPECTRUM:
            out.append((rolled + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """What training leaves: the n-grams looked for, the landmarks' rows over them, and the learned weights."""

    features: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def __post_init__(self) -> None:
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[self.features >> np.uint64(64 - SLOT_BITS)] = np.arange(len(self.features))

    def presence(self, texts: list[str]) -> np.ndarray:
        """A row for each text: which features are present in it, scaled to length one."""
        rows = np.zeros((len(texts), len(self.features)), np.float32)
        for row, text in zip(rows, texts, strict=True):
            found = grams(text)
            place = self.slots[found >> np.uint64(64 - SLOT_BITS)]
            row[place[self.features[place] == found]] = 1
        return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        margins = (self.presence(texts) @ self.landmarks.T) @ self.weights
        odds = np.exp(SHARPNESS * (margins - margins.max(axis=1, keepdims=True)))
        return [self.languages[k] for k in margins.argmax(axis=1)], odds.max(axis=1) / odds.sum(axis=1)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on landmarks drawn evenly from each language's texts."""
    names, target = np.unique(np.array(languages, dtype=object), return_inverse=True)
    chosen = np.concatenate([np.flatnonzero(target == k)[:LANDMARKS] for k in range(len(names))])
    seen, counts = np.unique(np.concatenate([np.unique(grams(texts[i])) for i in chosen]), return_counts=True)
    common = seen[np.lexsort((seen, -counts))][: 2 * FEATURES]
    # One feature for each slot of the lookup table; of two that meet there, the more common stays.
    _, first = np.unique(common >> np.uint64(64 - SLOT_BITS), return_index=True)
    features = common[np.sort(first)][:FEATURES]
    model = LanguageModel(features, np.zeros((0, len(features)), np.float32), np.zeros((0, 0)), list(names))
    rows = np.concatenate([model.presence(texts[at:at + 256]) for at in range(0, len(texts), 256)])
    model.landmarks = rows[chosen]
    among = (model.landmarks @ model.landmarks.T).astype(np.float64)
    kernel = (rows @ model.landmarks.T).astype(np.float64)
    one_hot = np.where(np.arange(len(names)) == target[:, None], 1.0, -1.0)
    weigh = 1 / np.sqrt(np.bincount(target)[target])[:, None]  # languages count alike, however many rows each has
    left = (kernel * weigh).T @ (kernel * weigh) + RIDGE * among / len(chosen) + 1e-6 * np.eye(len(chosen))
    model.weights = np.linalg.solve(left, (kernel * weigh).T @ (one_hot * weigh)).astype(np.float32)
    return model


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """A model from SAMPLE_ROWS rows of each language, chosen by a hash of their texts; None without labelled rows.

    Rows without a letter or a language, and texts over SAMPLE_CHARS, aren't learned from.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS) & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumn("place", F.xxhash64("text"))
    # Ranked by hashes alone, first within parts of a language, so no task gathers texts or a whole language; equal texts count once.
    first = lambda df, *group: df.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("place"))).where(F.col("n") <= SAMPLE_ROWS)
    hashes = usable.select("lang", "place").distinct().withColumn("part", F.pmod("place", F.lit(PARTS)))
    chosen = first(first(hashes, "lang", "part"), "lang").select("lang", "place", "n")
    # SAMPLE_ROWS hashes of each language are few enough to send to the texts.
    rows = usable.join(F.broadcast(chosen), ["lang", "place"]).dropDuplicates(["lang", "place"]).orderBy("lang", "n").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def predictor(model: LanguageModel | None) -> Column:
    """An Arrow function from texts to language and score."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for block in text_blocks(texts):
                for at in range(0, len(block), 256):
                    part = block[at:at + 256]
                    found, score = model.predict(part) if model else ([UNKNOWN] * len(part), np.zeros(len(part)))
                    lettered = [any(sign.group().isalpha() for sign in LETTER_LIKE.finditer(text)) for text in part]
                    names += [name if ok else UNKNOWN for name, ok in zip(found, lettered, strict=True)]
                    scores += np.where(lettered, score, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return on_texts(predict, "struct<lang_pred:string,score:double>")


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``df`` with lang_pred and score (0 to 1).

    Null texts, and texts without a letter, are ``und`` with score 0, as is
    every text if there was nothing to learn from.  Texts count whole, and
    equal texts get equal answers.  Columns of ``df`` with these names are replaced.
    """
    found = unused_name(df, "identified")
    out = df.withColumn(found, predictor(model)(F.col(text)))
    return out.withColumns({c: F.col(f"{found}.{c}") for c in ("lang_pred", "score")}).drop(found)


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", fold_of(F.col("doc_id"), 4) == 2)
    model = train(documents.where(~F.col("held_out")))
    return identify(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
