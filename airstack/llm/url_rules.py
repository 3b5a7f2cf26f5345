"""Allow and block lists of canonical URLs, applied through a blocked Bloom filter and an exact join.

A listed URL is a host and the start of a path, such as ``example.org/es/``.
It covers that host and its subdomains, and every path that starts so; of
several that fit, the longest decides.  Most pages fit no listed URL: a small
bit filter, tested inside the scan, lets them pass without any join.  Only
possible hits go to a hash join with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstack.llm.bloom import bloom_filter

#: The rules that the pages of a crawl are judged by.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z only) text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def covering(labels: int, lengths: list[int]) -> Column:
    """The listed URLs that could cover a page: so many last labels of its host, with each length of path start that it has."""
    has = F.size(F.split("host", r"\."))
    domain = F.substring_index("host", ".", -labels)
    fitting = F.filter(F.split(F.lit(",".join(map(str, lengths))), ",").cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.transform(fitting, lambda n: F.concat(domain, F.substring(F.col("path"), F.lit(1), n)))
    return F.when((F.col("host") != "") & (has >= labels), keys).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict.  Every page stays,
    repeated ones too.  Null urls and those without ``://`` have an empty host
    and path; they fit no rule, nor does any page if there are no rules: rule
    is null then, and verdict is ``otherwise``.  Rules that are listed twice
    with different verdicts block.  Columns of ``pages`` with the names of new ones are replaced.
    """
    listed = (rules.where("host is not null and path is not null and host != ''")
              .groupBy(F.concat("host", "path").alias("rule"), F.length("path").alias("path_chars"),
                       F.size(F.split("host", r"\.")).alias("labels"))
              .agg(F.max("verdict").alias("rule_verdict")))
    # How many host labels and path characters listed URLs have: these are the keys worth trying for a page.
    shapes = listed.select("labels", "path_chars").distinct().collect()
    seen = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not shapes:
        return seen.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    by_labels: dict[int, list[int]] = {}
    for labels, path_chars in sorted(shapes):
        by_labels.setdefault(labels, []).append(path_chars)
    keys = F.flatten(F.array(*(covering(labels, lengths) for labels, lengths in by_labels.items())))
    tried = seen.withColumn("possible_rules", F.filter(keys, bloom_filter(listed, "rule")))
    hits = (tried.where(F.size("possible_rules") > 0).select("host", "path", "possible_rules").distinct()
            .select("host", "path", F.explode("possible_rules").alias("rule"))
            .join(listed, "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), F.col("rule"), F.col("rule_verdict"))).alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.rule_verdict").alias("verdict")))
    clear = (tried.where(F.size("possible_rules") == 0).drop("possible_rules")
             .withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)}))
    judged = (tried.where(F.size("possible_rules") > 0).drop("possible_rules", "rule", "verdict")
              .join(hits, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))
    return clear.unionByName(judged)


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
