"""Remove passages that repeat across a corpus, in overlapping chunks of lines.

From each line a chunk reaches down, and another up, until it is just long
enough to be a passage.  So where a chunk ends depends on its own lines alone,
and the chunks that lie in a repeated passage cover all its lines, whatever
stands around it.  Chunks are compared by their SHA-256 digests, so no text is
shuffled to find the repeated ones; the first occurrence stays, the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.bloom import possible_hits
from airstack.llm.texts import checkpointed, unused_name

#: A single line from this length is a passage.
LONG_LINE = 200
#: Several lines are a passage from this length; shorter ones, such as headings and stock phrases, stay wherever they occur.
LEAST_CHARS = 100
#: Lines that reach LEAST_CHARS even if each has one character and a line break, and a blank start of the text.
MOST_LINES = LEAST_CHARS // 2 + 2
#: What may follow a line without making it another.
BLANKS = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The text's lines, each with the blank lines after it; joined by line breaks they are the text."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def reach(lengths: Column) -> Column:
    """How many of the first lines make a passage, given the lengths of lines; 0 if all of them don't."""
    enough = lambda sofar: (sofar["chars"] >= LONG_LINE) | ((sofar["chars"] >= LEAST_CHARS) & (sofar["lines"] > 1))
    state = lambda chars, lines, size: F.struct(chars.cast("int").alias("chars"), lines.cast("int").alias("lines"), size.cast("int").alias("size"))
    return F.aggregate(lengths, state(F.lit(-1), F.lit(0), F.lit(0)), lambda sofar, length: F.when(enough(sofar), sofar).otherwise(
        state(sofar["chars"] + length + 1, sofar["lines"] + (length > 0).cast("int"), sofar["size"] + 1)),
        lambda sofar: F.when(enough(sofar), sofar["size"]).otherwise(0))


def chunks(text: Column) -> Column:
    """The shortest passages that start or end at each line, once each: place of the first line, size in lines, and chunk."""
    lines = F.transform(F.array(lines_of(text)), lambda all_: F.struct(
        all_.alias("lines"), F.transform(all_, lambda line: F.length(F.rtrim(line, F.lit(BLANKS)))).alias("lengths")))
    # A chunk is coded as one number, place * 64 + size, as only plain values are made distinct quickly.
    code = lambda place, size: place.cast("long") * 64 + size
    down = lambda p: F.transform(p["lengths"], lambda length, i: code(i, F.when(length >= LONG_LINE, 1).otherwise(
        reach(F.slice(p["lengths"], i + 1, F.lit(MOST_LINES))))))
    start = lambda i: F.greatest(i - (MOST_LINES - 1), F.lit(0))
    upward = lambda p, i: F.reverse(F.slice(p["lengths"], start(i) + 1, i - start(i) + 1))
    up = lambda p: F.transform(F.transform(p["lengths"], lambda length, i: F.struct(i.alias("last"), F.when(length >= LONG_LINE, 1).otherwise(
        reach(upward(p, i))).alias("size"))), lambda c: code(c["last"] - c["size"] + 1, c["size"]))
    found = lambda p: F.filter(F.array_distinct(F.concat(down(p), up(p))), lambda c: F.pmod(c, F.lit(64)) > 0)
    return F.flatten(F.transform(lines, lambda p: F.transform(found(p), lambda c: F.struct(
        F.shiftright(c, 6).cast("int").alias("place"), F.pmod(c, F.lit(64)).cast("int").alias("size"),
        F.rtrim(F.array_join(F.slice(p["lines"], F.shiftright(c, 6).cast("int") + 1, F.pmod(c, F.lit(64)).cast("int")), "\n"), F.lit(BLANKS)).alias("chunk")))))


def drop_repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", classes: DataFrame | None = None) -> DataFrame:
    """``df`` with later occurrences of repeated passages cut out of the texts, and removed_chars.

    A passage is a line of LONG_LINE characters or several lines of LEAST_CHARS,
    and goes as a whole, with the blank lines after it.
    The first occurrence is the one in the row with the smallest key, null keys
    first, and there the earliest.  A line that only repeats itself within a text is no passage there.
    Every row stays; a text that holds nothing
    else becomes empty.  ``classes`` may tell the class of some keys, such as their near-duplicate
    class, in one row each (key, class): what only rows of one class share stays in all of them.  Null and empty texts stay as they are.  Rows that
    repeat a key and text count as one row, and are changed alike.  Columns named removed_chars are replaced.
    """
    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text")).where("text is not null")
    parts = rows.select("key", "version", F.explode(chunks(F.col("text"))).alias("part")).select(F.xxhash64("part.chunk").alias("hash"), "key", "version", "part.*")
    repeated = checkpointed(parts.groupBy("hash").count().where("count > 1").select("hash"))
    likely = possible_hits(parts, repeated, "hash").select(
        F.unhex(F.sha2("chunk", 256)).alias("digest"), "key", "version", "place", "size", F.col("chunk").rlike(r"^([^\n]+)(\n+\1)+$").alias("one_line"))
    place = ["key", "version", "place", "size"]
    if classes is not None:
        known = classes.select(F.col("key").alias("member"), "class")
        likely = likely.join(known, F.col("key") == F.col("member"), "left").withColumn("class", F.coalesce("class", "version"))
        place = ["class", *place]
    likely = checkpointed(likely.select("digest", F.struct(*place).alias("at"), "one_line"))
    first = likely.groupBy("digest").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last").drop("last")
    same_text = F.col("at.key").eqNullSafe(F.col("first.key")) & (F.col("at.version") == F.col("first.version"))
    elsewhere = ~same_text if classes is None else ~F.col("at.class").eqNullSafe(F.col("first.class"))
    # Within a text, a copy starts after the end of the first occurrence.
    apart = (F.col("at.place") >= F.col("first.place") + F.col("first.size")) & ~F.col("one_line")
    later = likely.join(first, "digest").where(elsewhere | (same_text & apart))
    cut_key, version, places = (unused_name(df, name) for name in ("cut_key", "cut_version", "cut_places"))
    cut = (later.groupBy(F.col("at.key").alias(cut_key), F.col("at.version").alias(version))
           .agg(F.collect_set(F.struct("at.place", "at.size")).alias(places)))
    joined = df.drop("removed_chars").join(cut, F.col(key).eqNullSafe(F.col(cut_key)) & (F.xxhash64(text) == F.col(version)), "left")
    gone = F.flatten(F.transform(places, lambda c: F.sequence(c["place"], c["place"] + c["size"] - 1)))
    kept = F.transform(F.array(lines_of(F.col(text))), lambda all_: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), gone), lambda i: F.get(all_, i)), "\n"))
    left = F.when(F.col(places).isNull(), F.col(text)).otherwise(F.get(kept, F.lit(0)))
    return (joined.withColumn("removed_chars", F.length(text)).withColumn(text, left)
            .withColumn("removed_chars", F.coalesce(F.col("removed_chars") - F.length(text), F.lit(0)).cast("long"))
            .drop(cut_key, version, places))


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and how much went."""
    return drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
