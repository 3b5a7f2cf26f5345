"""A blocked Bloom filter made of Spark columns: one 64-bit word for each block, tested without a shuffle.

It lets most rows pass a list without a join.  Rows that it holds back are
possible hits, which an exact join with the list has to settle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a filter that becomes part of a query plan, and least of any.
BLOCKS = 32_768
#: Most words of a filter that is broadcast as a table, about 100 MB; a list of more than
#: 30 million keys makes more false positives.
MOST_BLOCKS = 2**22
#: Listed keys for each word, about; then one unlisted key in thirty passes.
KEYS_IN_BLOCK = 8
#: Bits that each listed key sets in its block.
BITS = 4


def block_of(key: Column, blocks: int = BLOCKS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bits_of(key: Column) -> Column:
    """The bits that a key sets in its block, from a second hash."""
    second, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftright(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def filter_words(listed: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of the listed keys: listed_block and listed_bits, at most ``blocks`` rows."""
    return listed.groupBy(block_of(F.col(key), blocks).alias("listed_block")).agg(F.bit_or(bits_of(F.col(key))).alias("listed_bits"))


def possible_hits(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is listed, and few others.

    The filter is broadcast as a table, so query plans stay small.  It grows
    with the list up to MOST_BLOCKS; ``listed`` is counted first, so it should be stored.
    """
    blocks, wanted = BLOCKS, min(MOST_BLOCKS, listed.count() / KEYS_IN_BLOCK)
    while blocks < wanted:
        blocks *= 2
    bits = bits_of(F.col(key))
    hit = (block_of(F.col(key), blocks) == F.col("listed_block")) & (F.col("listed_bits").bitwiseAND(bits) == bits)
    return df.join(F.broadcast(filter_words(listed, key, blocks)), hit, "left_semi")


def bloom_filter(listed: DataFrame, key: str) -> Callable[[Column], Column]:
    """The same test as a column function, for keys inside arrays.  The filter becomes part of the query plan."""
    words = [0] * BLOCKS
    for block, word in filter_words(listed, key).collect():
        words[block] = word
    constant = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
    return lambda tested: F.get(constant, block_of(tested)).bitwiseAND(bits_of(tested)) == bits_of(tested)
