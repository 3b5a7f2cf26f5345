"""Find licences by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, owners and some
spellings.  All of that is normalised, and what is left has to
equal a known licence as a whole.  Each line is looked up in the same way, for
works that only name their licence in a sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.bloom import bloom_filter
from airstack.llm.licence_texts import LICENCES, NOTICES
from airstack.llm.texts import checkpointed

#: How a statement of who owns a work starts: a copyright sign, or the word before a sign or a year.
OWNED = r"copyright[\s:,]*(?:\(c\)|©|(?=\d{4}))|\(c\)\s*(?:copyright\s*)?(?=\d{4})|©"
#: What follows the word copyright in licence clauses, where it names no owner.
CLAUSE = r"(?:(?:holder|notice|license|law|statement|disclaimer|interest|protection|permission|right|treat|patent)\w*|status|and|or|in|of|on|to|as|for|is)\b"
#: Characters of an ownership statement within or after a licence text, where such statements are parts of forms.
#: The statements before a licence may be of any length.
INNER_CHARS = 150
#: Spellings that mean the same.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "acknowledgement": "acknowledgment",
             "merchantibility": "merchantability", "favour": "favor", "whilst": "while", "per cent": "percent", "https": "http",
             "copyright owner": "copyright holder"}


def plain_words(text: Column) -> Column:
    """The text in lower case with words parted by one space, and © where an ownership statement starts; lines stay lines."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), OWNED, " © "), r"[^\p{L}\p{N}©\n]+", " ")
    return F.trim(F.regexp_replace(out, r" ?\n ?", "\n"))


def usual(words: Column) -> Column:
    """The words with equal spellings."""
    for spelling, other in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(other))
    return words


def whole(words: Column) -> Column:
    """Plain words as one line, which doesn't depend on where the lines broke."""
    return usual(F.trim(F.regexp_replace(words, r"\s+", " ")))


def without_owners(licences: DataFrame) -> Callable[[Column], Column]:
    """A function that takes ownership statements out of one-line texts.

    If a text starts with one, all up to the first words of a known licence says who owns the work.
    Further statements end before the next one, before such first words, or with the text.
    """
    first = licences.select(F.regexp_extract(whole(plain_words(F.col("text"))), r"^(?:[^ ©]+ ){0,3}[^ ©]+", 0).alias("words")).where("words != ''")
    starts = "|".join(sorted(row["words"] for row in first.distinct().collect())) or "(?!)"
    owners = rf"^ *(?:©|copyright (?!{CLAUSE})).*?(?=\b(?:{starts})\b)"
    statement = (rf"©.{{0,{INNER_CHARS}}}?(?=©|\b(?:{starts})\b|$)"
                 rf"|\bcopyright (?!{CLAUSE}).{{1,{INNER_CHARS}}}?(?=©|\b(?:{starts})\b)")
    reserved = lambda line: F.replace(line, F.lit("all rights reserved"), F.lit(""))
    return lambda line: F.trim(F.regexp_replace(F.regexp_replace(F.regexp_replace(reserved(line), owners, ""), statement, ""), " +", " "))


def find_licences(df: DataFrame, licences: DataFrame, notices: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each row of ``df``: its key, ``licence`` and ``named``.

    ``licences`` and ``notices`` have the columns licence and text.  licence is
    the known licence that the text is, smallest name first if several have that text, or null; named lists the
    licences that single lines name, in order and once each.  Null and empty
    texts have neither, and neither have texts that only say who owns a work.
    Rows that repeat are looked up alike, each on its own.
    """
    unowned = without_owners(licences)
    digests = lambda known, line: (known.select("licence", F.sha2(line, 256).alias("digest")).groupBy("digest").agg(F.min("licence").alias("found")))
    one_line = whole(plain_words(F.col("text")))
    known = digests(licences, unowned(one_line)).withColumn("is_whole", F.lit(True)).unionByName(
        digests(notices, one_line).withColumn("is_whole", F.lit(False)))
    listed = bloom_filter(known, "digest")
    part = lambda is_whole, digest: F.struct(F.lit(is_whole).alias("is_whole"), digest.alias("digest"))
    parts = F.flatten(F.transform(F.array(plain_words(F.col(text))), lambda plain: F.concat(
        F.array(part(True, F.sha2(unowned(whole(plain)), 256))),
        F.transform(F.filter(F.split(usual(plain), "\n"), lambda line: line != ""), lambda line: part(False, F.sha2(line, 256))))))
    # Most texts have no possible hit; they pass here and go into no join.
    tried = checkpointed(df.select(F.col(key).alias("key"), F.filter(parts, lambda p: listed(p["digest"])).alias("parts")))
    hits = (tried.where(F.size("parts") > 0).select("key", F.explode(F.array_distinct("parts")).alias("part")).select("key", "part.*")
            .join(known, ["digest", "is_whole"]).groupBy("key")
            .agg(F.min(F.when(F.col("is_whole"), F.col("found"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("is_whole"), F.col("found")))).alias("named")))
    none = F.array().cast("array<string>")
    clear = tried.where(F.coalesce(F.size("parts"), F.lit(0)) <= 0).select("key", F.lit(None).cast("string").alias("licence"), none.alias("named"))
    found = (tried.where(F.size("parts") > 0).select("key").join(hits.withColumnRenamed("key", "hit"), F.col("key").eqNullSafe(F.col("hit")), "left")
             .select("key", "licence", F.coalesce("named", none).alias("named")))
    return clear.unionByName(found).withColumnRenamed("key", key)


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that every document is, and those that its lines name."""
    known = [spark.createDataFrame(rows, "licence string, text string") for rows in (LICENCES, NOTICES)]
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), *known)
