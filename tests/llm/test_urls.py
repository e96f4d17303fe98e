"""Addresses are split and ruled as a plain reading says; the model does well on addresses it has not seen."""

from __future__ import annotations

import random
import re
import time

from starloom.llm import urls


def plain_rule(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*)(?s:.*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(r), r, v) for v, r in urls.RULES if path.startswith("/" + r.split("/", 1)[1])
               and ("." + host).endswith("." + r.split("/", 1)[0])]
    return host, path, max(fitting)[1] if fitting else None, max(fitting)[2] if fitting else None


ODD = [None, "", "no scheme", "http://", "://a.ORG/x", "http://a.org", "http://ÄA.com?x/fr/", "http://x.com/fr/1?q#z", "http://xcom/fr/",
       "a\nb://m.example.org/es/\n1", "http://example.org/en/15", "http://example.org/en/2", "x://y://z.org/", "http://com/de/", "u://h.com#/de/"]


def test_rules(spark):
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(ODD)], "page_id int, url string, host string")
    rows = urls.filter_urls(df).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        host, path, rule, verdict = plain_rule(ODD[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_held_out_addresses(spark):
    rng = random.Random(14)
    def address(bad):  # made-up addresses
        name = "".join(rng.choice("abcdefghij") for _ in range(8))
        return f"http://{name}{rng.choice(['casino', 'pills']) if bad else rng.choice(['school', 'news'])}.net/{rng.randrange(1000)}"
    rows = [(address(i % 2), "block" if i % 2 else "allow") for i in range(1200)]
    pages = spark.createDataFrame(rows[600:], "url string, expected string")
    judged = urls.filter_urls(pages, labelled=spark.createDataFrame(rows[:600], "url string, verdict string"), rules=())
    right = judged.where("verdict = expected").count()
    assert right >= 0.95 * 600


def test_labels_of_one_kind_or_none(spark):
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    none = spark.createDataFrame([], "url string, verdict string")
    blocked = spark.createDataFrame([("http://b.net/", "block")], "url string, verdict string")
    assert urls.filter_urls(pages, labelled=none).first().verdict == "allow"
    assert urls.filter_urls(pages, labelled=blocked).first().verdict == "block"


def test_long_addresses_take_time_in_proportion(spark):
    labelled = spark.createDataFrame([("http://a.net/", "allow"), ("http://b.net/", "block")], "url string, verdict string")
    def seconds(n):
        start = time.perf_counter()
        pages = spark.createDataFrame([("http://a.net/" + "abcdefgh/" * n, "mine")], "url string, judged string")
        row = urls.filter_urls(pages, labelled=labelled, rules=()).first()
        assert row.verdict in ("allow", "block") and row.judged == "mine"
        return time.perf_counter() - start
    seconds(10)
    assert seconds(100000) < 3.2 * seconds(50000)


def test_no_pages(spark):
    assert urls.filter_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []
