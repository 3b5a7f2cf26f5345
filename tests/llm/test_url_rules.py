import os
import re

from airstack.llm.url_rules import CRAWL_RULES, judge_pages, judge_urls

URLS = [None, "", "no scheme", "http://", "http://example.org", "http://EXAMPLE.org/es/a?b#c", "https://a.b.example.org/en/12", "x://example.org/en/2",
        "http://notexample.org/es/1", "http://org/", "http://org", "http://a.com/de/x", "http://a.com/fr/x", "http://a.com/fr", "http://com/de/://b/c",
        "http://ÄÖ.org/Es/", "http://example.org\n/es/", "http://a..org/x", "http://.org/", "http://example.org./es/", "http://example.org:80/es/", "://org/x"]


def plain(url, rules, otherwise="allow"):
    """The rules applied one by one."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, otherwise)))


def test_verdicts_equal_those_of_rules_applied_one_by_one(spark):
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i % 20, url, "mine") for i, url in enumerate(URLS + URLS)], "page_id long, url string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert sorted((r["url"] or "?", r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in found) == sorted(
        (url or "?", *(x or "" for x in plain(url, CRAWL_RULES))) for url in URLS + URLS)


def test_all_pages_of_a_table(spark, small):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(os.path.join(small, "pages.parquet")).collect()}
    found = {r["page_id"]: tuple(r)[1:] for r in judge_pages(spark, small).collect()}
    assert found == {i: plain(url, CRAWL_RULES) for i, url in urls.items()}


def test_long_lists_no_rules_and_no_pages(spark):
    listed = [(f"h{i}.example", f"/{'p' * (i % 7)}", "block") for i in range(3000)] + [("h1.example", "/pp", "allow"), (None, "/", "block"), ("x", None, "block")]
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://www.h{i}.example/ppp") for i in range(0, 6000, 7)] + [(None, "http://h1.example/pp")], "page_id long, url string")
    by_host = {}
    for host, path, verdict in listed[:-2]:
        by_host.setdefault(host, []).append((host, path, verdict))
    for r in judge_urls(pages, rules).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain(r["url"], by_host.get(r["host"].removeprefix("www."), []))
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
