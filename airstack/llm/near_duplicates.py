"""Near-duplicate documents by b-bit MinHash.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least 0.8; a class is what links connect.

1. Each text gets minima of its shingle hashes under many hash functions.
   Bands of minima are its bucket keys, and four bits of each are packed into its signature.
2. Texts with equal shingle sets are one member from here on.
3. The smallest member of a bucket is its hub, and a family is everything that
   meets a hub in some bucket.  Two linked texts share a bucket, so they share a family.
4. Members without a partner whose signature looks similar enough drop out.
5. Families are cut into blocks of bounded size, with the hub in each.  Links in
   a block are confirmed on the full shingle sets, and a block returns one row for each
   member, not its pairs.  What isn't connected to the hub then meets the other blocks,
   by signatures first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.bloom import possible_hits
from airstack.llm.components import connected_components
from airstack.llm.texts import checkpointed, on_texts, text_blocks

#: Words in a shingle, and the percentage of shared shingles that links two texts.
SHINGLE_WORDS, PERCENT = 5, 80
#: Minima of each text, and bits kept of each.
MINIMA, BITS = 160, 4
#: Members and shingles in a block of a family, about.
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 1_000_000
#: Members whose signatures one task compares with those of a whole family.
SLICE_MEMBERS = 2_048

RANDOM = np.random.default_rng(8)
BYTE_VALUES = RANDOM.integers(1, 2**63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
FACTORS = (RANDOM.integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SHIFTS = RANDOM.integers(0, 2**32, MINIMA, np.uint32)[:, None]


def band_rows(percent: int) -> int:
    """Minima in a band: the most that miss a pair at this similarity at most once in 300,000 times.  At 80 they are 5, in 32 bands."""
    return next((rows for rows in (5, 4, 2) if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= 1 / 300_000), 1)


def least_agreeing(percent: int) -> int:
    """How many minima have to agree for a closer look: 4.6 standard deviations under what this similarity gives."""
    share = percent / 100 + (1 - percent / 100) / 2**BITS
    return int(MINIMA * share - 4.6 * (MINIMA * share * (1 - share)) ** 0.5)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with every bit depending on every other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of a number, modulo 2^64."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, with A-Z as a-z, from running sums over the text's bytes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], ~BREAKS[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    bits = max(12, len(data).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BASE, bits)[:len(data)], dtype=np.uint64)])
    # What a word adds to the sum carries the power of its place, which the inverse takes away.
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, bits)[starts])


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct shingle hashes in order; a shorter text is one shingle, and one without words has none."""
    hashes = word_hashes(text)
    words = min(words, len(hashes))
    rolled = np.full(len(hashes) - words + 1 if words else 0, words, np.uint64)
    for n in range(words):
        rolled = mixed(rolled + hashes[n:n + len(rolled)])
    return np.unique(rolled)


def minima(members: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = (members >> np.uint64(32)).astype(np.uint32)
    parts = [(low[at:at + 8192] * FACTORS + SHIFTS).min(axis=1) for at in range(0, len(low), 8192)]
    return np.minimum.reduce(parts)


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima of several texts, sixteen in a 64-bit word."""
    low = (least & np.uint32(15)).astype(np.uint64).reshape(len(least), -1, 64 // BITS)
    return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64).view(np.int64)


def signer(words: int, percent: int) -> Callable[[Column], Column]:
    """An Arrow function from texts to set size, digest of the set, bucket keys and packed signature."""
    in_band = band_rows(percent)

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, least = [], [], []
            for block in text_blocks(texts):
                for text in block:
                    members = shingles(text, words)
                    sizes.append(len(members))
                    digests.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                    least.append(minima(members) if len(members) else np.zeros(MINIMA, np.uint32))
            rows = np.array(least, np.uint32).reshape(-1, MINIMA)
            keys = np.broadcast_to(np.arange(MINIMA // in_band, dtype=np.uint64), (len(rows), MINIMA // in_band))
            for k in range(in_band):
                keys = mixed(keys + rows[:, k::in_band])
            lists = lambda x: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists(keys.view(np.int64)), lists(packed(rows))],
                ["n_shingles", "set_digest", "buckets", "signature"])

    return on_texts(sign, "struct<n_shingles:bigint,set_digest:binary,buckets:array<bigint>,signature:array<bigint>>")


def shingler(words: int) -> Callable[[Column], Column]:
    """An Arrow function from texts to their full shingle sets."""

    def full(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingles(text, words) for block in text_blocks(texts) for text in block]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))

    return on_texts(full, "array<bigint>")


def agreeing(a: Column, b: Column) -> Column:
    """How many of the packed minima of two signatures agree."""
    total = F.lit(0)
    for k in range(MINIMA * BITS // 64):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
        total = total + 64 // BITS - F.bit_count(x)
    return total


def roots(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, seeking: np.ndarray, first: int, percent: int) -> np.ndarray:
    """For each member of a block, the root of what it is linked with: ``first`` if that's among it, else the smallest.

    Only ``seeking`` members look for links; the others are just found.
    """
    order = np.lexsort((ids, ids != first, ~seeking))
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for at, i in enumerate(order[: int(seeking.sum())].tolist()):
        others = order[at + 1:]
        x = signatures[others] ^ signatures[i]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        same = MINIMA - np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(same >= least_agreeing(percent))
        for j in others[near[np.argsort(-same[near], kind="stable")]].tolist():
            a, b = root(i), root(j)
            small, large = sorted((len(sets[i]), len(sets[j])))
            if a == b or 100 * small < percent * large:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (small + large - shared):
                keep, drop = (a, b) if (ids[a] != first, ids[a]) <= (ids[b] != first, ids[b]) else (b, a)
                parent[drop] = keep
    return ids[[root(i) for i in range(len(ids))]]


def block_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """A grouped function over one block: hub, member and the member's root in it."""

    def link(block: pa.Table) -> pa.Table:
        ids, unique = np.unique(block["id"].to_numpy(), return_index=True)
        block = block.take(pa.array(unique))
        sets = [row.values.to_numpy().view(np.uint64) for row in block["members"]]
        signatures = block["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        hub, seeking = block["hub"][0].as_py(), block["seeking"].to_numpy()
        found = roots(ids, sets, signatures, seeking, hub, percent)
        return pa.table({"hub": np.full(len(ids), hub), "id": ids, "root": found})

    return link


def with_likely_partner(family: DataFrame, percent: int) -> DataFrame:
    """The members of families (hub, id, signature) that look similar enough to another member of theirs.

    Each is compared with its hub first, which settles most members of a large family.  The
    others are cut into slices, so that no task compares a whole family with itself.
    """
    own = family.where("id = hub").select("hub", F.col("signature").alias("hub_signature"))
    near_hub = agreeing(F.col("signature"), F.col("hub_signature")) >= least_agreeing(percent)
    compared = checkpointed(family.join(own, "hub").withColumn("near_hub", near_hub).drop("hub_signature"))
    near = compared.where("near_hub and id != hub")
    hubs = compared.where("id = hub").join(near.select("hub").distinct(), "hub", "left_semi")
    far = compared.where("not near_hub")
    slices = far.groupBy("hub").agg(F.ceil(F.count("*") / SLICE_MEMBERS).alias("slices"))
    far = far.join(slices, "hub").withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
    others = compared.where("id != hub").join(slices, "hub").select(
        F.col("hub").alias("other_hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other_slice"),
        F.col("id").alias("other"), F.col("signature").alias("other_signature"))
    far = far.join(others, (F.col("hub") == F.col("other_hub")) & (F.col("slice") == F.col("other_slice")) & (F.col("id") != F.col("other"))
                   & (agreeing(F.col("signature"), F.col("other_signature")) >= least_agreeing(percent)), "left_semi").drop("slices", "slice")
    return near.unionByName(hubs).unionByName(far).drop("near_hub")


def likely_across(seekers: DataFrame, divided: DataFrame, percent: int) -> DataFrame:
    """Of seekers and the members of other blocks, those that look similar to one of the other kind."""
    place = ["hub", "home", "block"]
    sought = divided.join(seekers.select(*place).distinct(), ["hub", "block"]).withColumn("seeking", F.lit(False))

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(*(F.col(c).alias(f"other_{c}") for c in (*place, "signature")))
        same = [F.col(c) == F.col(f"other_{c}") for c in place]
        return some.join(others, [*same, agreeing(F.col("signature"), F.col("other_signature")) >= least_agreeing(percent)], "left_semi")

    sought = checkpointed(near(sought, seekers))
    return near(seekers, sought).unionByName(sought)


def confirmed_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, root) that connect just those members that confirmed similarities connect."""
    keys = members.select("id", F.explode("buckets").alias("bucket"))
    hubs = keys.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("bucket", "hub")
    family = keys.join(hubs, "bucket").select("hub", "id").distinct()
    likely = checkpointed(with_likely_partner(family.join(members.select("id", "signature", "n_shingles"), "id"), percent))
    sets_of = lambda listed: possible_hits(texts, listed, "id").select("id", shingler(words)(F.col("text")).alias("members"))
    blocks = likely.groupBy("hub").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = likely.drop("n_shingles").join(blocks, "hub").withColumn("seeking", F.lit(True))
    # The hub stands in every block of its family.
    placed = placed.where("id != hub").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).unionByName(
        placed.where("id = hub").withColumn("block", every_block))
    schema = "hub long, id long, root long"
    found = checkpointed(placed.join(sets_of(likely), "id").groupBy("hub", "block").applyInArrow(block_links(percent), schema))
    links = found.where("id != root").select("id", "root")
    divided = placed.where("blocks > 1 and id != hub")
    loose = divided.join(found.where("root != hub").select("hub", "id"), ["hub", "id"])
    # What its own block left unconnected to the hub seeks links in every other block of the family.
    # Signatures meet first, and full sets follow only where they look similar.
    seekers = loose.withColumnRenamed("block", "home").withColumn("block", every_block).where("block != home")
    met = checkpointed(likely_across(seekers, divided, percent))
    across = (met.join(sets_of(met), "id").groupBy("hub", "home", "block")
              .applyInArrow(block_links(percent), schema).where("id != root").select("id", "root"))
    return links.unionByName(across)


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``df``: its key, n_shingles, component_id (the smallest key of its class) and kept.

    ``key`` holds whole numbers.  Null texts and those without words have an
    empty set and are alone.  Texts of fewer words than a shingle are one
    shingle.  Rows that share a key are in one class, which one of their texts
    decides.  Rows with a null key have no component and are kept.
    Long texts count whole, and an empty table gives an empty one.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = checkpointed(texts.withColumn("signed", signer(words, percent)(F.col("text"))).select("id", "signed.*"))
    usable = signed.where("id is not null and n_shingles > 0")
    classes = usable.groupBy("set_digest").agg(F.min("id").alias("first"))
    chosen = classes.groupBy(F.col("first").alias("id")).agg(F.min("set_digest").alias("set_digest"))
    members = usable.join(chosen, ["id", "set_digest"]).drop("set_digest").dropDuplicates(["id"])
    links = confirmed_links(texts.where("id is not null"), members, words, percent)
    component = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(component, F.col("first") == F.col("node"), "left")
    named = named.select("set_digest", F.coalesce("component", "first").alias("component_id"))
    out = signed.select("id", "n_shingles", "set_digest").join(named, "set_digest", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
