"""Toxicity from a weighted lexicon.

Texts are folded first: letter case, look-alike letters of other alphabets and
digits that stand for letters.  An Aho-Corasick automaton then finds all terms
in one pass.  Matches inside an exception phrase, or inside a longer word,
don't count.  The sum of the weights, divided by a slowly growing function of
the length, gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.texts import checkpointed, fold_of, on_texts, text_blocks

#: Insults that are looked for in any corpus; training adds terms and sets the weights.
INSULTS = ("arsehole", "asshole", "bastard", "bitch", "clown", "coward", "cretin", "crybaby", "degenerate", "dimwit",
           "disgusting", "dumb", "dumbass", "fool", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "liar",
           "loser", "lowlife", "moron", "moronic", "parasite", "pathetic", "pig", "retard", "scum", "scumbag", "shithead",
           "sicko", "slob", "stupid", "trash", "twat", "useless", "vermin", "wanker", "weirdo", "worthless")
#: Phrases in which such words insult nobody.
HARMLESS = ("class clown", "clown fish", "clownfish", "garbage bag", "garbage collection", "garbage collector", "garbage truck",
            "guinea pig", "pig iron", "trash bag", "trash bin", "trash can", "trash folder")
#: Letters of other alphabets, digits and signs, and the letters they pass for.
LOOKALIKES = {
    "a": "4@аα", "b": "8вβ", "c": "(сϲ", "d": "ԁ", "e": "3еεё", "g": "9ɡ",
    "h": "һн", "i": "1!іιı", "j": "ј", "k": "кκ", "l": "ӏ", "m": "м",
    "n": "ոη", "o": "0оοօ", "p": "рρ", "q": "ԛ", "r": "г", "s": "5$ѕ",
    "t": "7+тτ", "u": "սυ", "v": "νѵ", "w": "ԝω", "x": "хχ", "y": "уү",
    "z": "2"}
#: Labelled rows that training looks at.
SAMPLE_ROWS = 10_000
#: What a new term has to show: toxic texts it occurs in, as a number and as a share, and how many times as common it is in them.
TERM_TEXTS, TERM_SHARE, TERM_RATIO = 4, 0.005, 20.0
#: Lengths of word beginnings that are tried as terms besides whole words; ``*`` marks them.
STEMS = (4, 5, 6)
#: Weight of a term that training never met.
UNSEEN_WEIGHT = 2.0


def fold_table() -> dict[int, str]:
    """One letter for each letter, so that places in the folded text are those of the text."""
    lower = {code: char.lower() for code in range(0x600) if len((char := chr(code)).lower()) == 1 and char.lower() != char}
    alike = {ord(char): letter for letter, chars in LOOKALIKES.items() for char in chars}
    return lower | alike | {code: alike[ord(char)] for code, char in lower.items() if ord(char) in alike}


FOLD = fold_table()
#: The same folding for Spark's translate().
FOLD_FROM, FOLD_TO = "".join(map(chr, FOLD)), "".join(FOLD.values())


@dataclass
class Lexicon:
    """Weights of folded terms, exception phrases, and the two figures that turn a rate into a score."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, UNSEEN_WEIGHT))
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 4.0
    middle: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        terms: dict[str, list[tuple[float, bool]]] = {}
        for term, weight in [*self.weights.items(), *((phrase, 0.0) for phrase in self.harmless)]:
            terms.setdefault(term.removesuffix("*").translate(FOLD), []).append((weight, term.endswith("*")))
        for term, meanings in terms.items():
            found.add_word(term, (len(term), meanings))
        found.make_automaton()
        return found


def rate(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of the terms that count, by length; where several start at one place, the heaviest counts."""
    hits: dict[int, tuple[float, int]] = {}
    harmless = []
    for end, (length, meanings) in automaton.iter(text.translate(FOLD)):
        start = end - length + 1
        # A letter or digit before the match makes it part of a longer word, and so does one after it, but for stems.
        if start and text[start - 1].isalnum():
            continue
        inside = text[end + 1:end + 2].isalnum()
        for weight, stem in meanings:
            if stem or not inside:
                if weight:
                    hits[start] = max(hits.get(start, (0.0, 0)), (weight, end))
                else:
                    harmless.append((start, end))
    total, at = 0.0, 0
    harmless.sort()
    for start, (weight, end) in sorted(hits.items()):
        while at < len(harmless) and harmless[at][1] < end:
            at += 1
        if at == len(harmless) or harmless[at][0] > start:
            total += weight
    return total / (1 + math.log1p(len(text) / 1000))


def rater(lexicon: Lexicon) -> Column:
    """An Arrow function from texts to rates."""

    def rates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pa.array([rate(text, automaton) for block in text_blocks(texts) for text in block], pa.float64())

    return on_texts(rates, "double")


def fit_threshold(rates: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the score: the middle is where fewest labelled rows fall on the wrong side."""
    order = np.argsort(rates, kind="stable")
    rates, toxic = rates[order], toxic[order]
    # Errors if everything from each place on counts as toxic.
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((1 - toxic)[::-1])[::-1], 0)
    edges = np.append(np.append(rates[0] - 1, (rates[1:] + rates[:-1]) / 2), rates[-1] + 1)
    usable = np.append(np.append(True, rates[1:] > rates[:-1]), True) & (edges > 0)
    if not usable.any():
        return 4.0, 1.0
    middle = float(edges[usable][np.argmin(wrong[usable])])
    return 4.0 / middle, middle


def stem_of(length: int) -> Callable[[Column], Column]:
    """The beginning of a word, with the mark of stems; an empty text for words no longer than that."""
    return lambda word: F.when(F.length(word) > length, F.concat(F.substring(word, 1, length), F.lit("*"))).otherwise("")


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Lexicon:
    """A lexicon weighted by labelled rows; the plain one if either label is missing.

    Terms count once for each text.  A term's weight is the logarithm of how
    many times as common it is in toxic texts.
    """
    lexicon = Lexicon()
    rows = checkpointed(labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)"))
    totals = dict(rows.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return lexicon
    words = F.array_distinct(F.split(F.translate("text", FOLD_FROM, FOLD_TO), r"[^\p{L}]+"))
    known = F.col("term").isin(sorted(term.translate(FOLD) for term in INSULTS))
    terms = F.array_distinct(F.concat(words, *(F.transform(words, stem_of(n)) for n in STEMS)))
    counts = (rows.select("toxic", F.explode(terms).alias("term")).where("length(term) > 2")
              .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    share = lambda count, label: (F.col(count) + 0.5) / (totals[label] + 1)
    ratio = (share("bad", 1) / share("good", 0)).alias("ratio")
    found = (counts.select("term", "bad", ratio).where(known | ((F.col("bad") >= max(TERM_TEXTS, TERM_SHARE * totals[1])) & (F.col("ratio") >= TERM_RATIO)))
             .collect())
    # The beginning of a listed insult says no more than the insult does.
    covered = {term.translate(FOLD)[:n] + "*" for term in INSULTS for n in STEMS}
    lexicon.weights |= {r["term"]: max(0.1, math.log(r["ratio"])) for r in found if r["term"] not in covered}
    sample = rows.select("toxic", rater(lexicon)(F.col("text")).alias("rate")).toPandas()
    lexicon.slope, lexicon.middle = fit_threshold(sample["rate"].to_numpy(), sample["toxic"].to_numpy())
    return lexicon


def sampled_labels(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """At most SAMPLE_ROWS labelled ids, chosen by a hash."""
    return labels.select(key, "toxic").where(F.col("toxic").isNotNull()).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS)


def score_texts(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``df`` with score (0 to 1, higher: more likely toxic) and predicted (1 from a score of 0.5).

    Null and empty texts score as texts without a listed term.  Texts are
    searched whole, equal texts score alike, and every row stays.  Columns of
    ``df`` with these names are replaced.
    """
    rates = df.withColumn("score", rater(lexicon)(F.col(text)))
    score = 1 / (1 + F.exp(-lexicon.slope * (F.col("score") - lexicon.middle)))
    return rates.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learn_from(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the labelled documents outside the held-out fifth."""
    sample = sampled_labels(labels.where(fold_of(F.col("doc_id"), 5) != 0))
    return train(documents.select("doc_id", "text").join(sample, "doc_id"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    lexicon = learn_from(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (score_texts(documents, lexicon).withColumn("held_out", fold_of(F.col("doc_id"), 5) == 0)
            .select("doc_id", "held_out", "score", "predicted"))
