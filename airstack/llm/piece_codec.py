"""SentencePiece encoding and decoding of whole texts, through a table of distinct marked words.

SentencePiece writes each space as a marker character before it merges pieces.
Where no piece of a model continues past a marker, merges never cross the start
of a marked word, so each distinct marked word needs segmenting only once; the
ids of a text are those of its words, joined back in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.texts import on_texts, text_blocks

MARK = "\u2581"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Marked words a task remembers before it starts its table anew, and the longest one it remembers.
TABLE_WORDS, WORD_CHARS = 200_000, 64


def keeps_words_apart(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True if the model changes no character, marks the start of a text, and has no piece past a marker."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    probe = "A  \ufb01 \u00c5\t\u212b "
    same = "".join(model.encode(probe[:4], out_type=str)) == f"{MARK}A{MARK}{MARK}\ufb01"
    return same and model.decode(model.encode(probe)) == probe and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)


class WordTable:
    """Ids of the distinct marked words seen so far by one task, as the bytes of 32-bit numbers."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model, self.apart = model, keeps_words_apart(model)
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the model's own encode gives them."""
        if not self.apart:
            return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]
        words = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        new = list(set(chain.from_iterable(words)).difference(self.ids))
        # The model puts one marker before whatever it encodes, so each word goes in without its first.
        found = self.model.encode([word[1:].replace(MARK, " ") for word in new], num_threads=1)
        self.ids.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, found, strict=True))
        if MARK in self.ids:
            self.ids[MARK] = np.array([self.model.piece_to_id(MARK)], np.int32).tobytes()
        out = [np.frombuffer(b"".join(map(self.ids.__getitem__, row)), np.int32) for row in words]
        for word in new:
            if len(word) > WORD_CHARS:
                del self.ids[word]
        return out


def encoder(model_path: str) -> Callable[[Column], Column]:
    """A column function from texts to arrays of piece ids, without begin or end ids.

    Null and empty texts give an empty array.  The model file is read here
    and travels with the tasks, so executors need no copy of it.
    """
    with open(model_path, "rb") as file:
        proto = file.read()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(sentencepiece.SentencePieceProcessor(model_proto=proto))
        for texts in batches:
            rows = [ids for block in text_blocks(texts) for ids in table.encode(block)]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))

    return on_texts(encode, "array<int>")


def decoder(model_path: str) -> Callable[[Column], Column]:
    """A column function from arrays of piece ids to texts; null and empty arrays give an empty text."""
    with open(model_path, "rb") as file:
        proto = file.read()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for rows in batches:
            texts: list[str] = []
            for at in range(0, len(rows), 256):
                texts += [model.decode(ids) if ids else "" for ids in rows.slice(at, 256).to_pylist()]
            yield pa.array(texts, pa.string())

    return on_texts(decode, "string")


def encode_texts(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``df`` with the piece ids of each text.

    Every row stays, repeated ones too; a column already named like ``ids`` is
    replaced.  Null and empty texts get an empty array.  Long texts are encoded
    whole, and an empty table gives an empty one.
    """
    return df.withColumn(ids, encoder(model_path)(F.col(text)))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode_documents(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    path = model_path or default_model()
    ids = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), path).drop("text")
    return ids.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(path)(F.col("piece_ids")), 256).alias("decoded_sha256"))
