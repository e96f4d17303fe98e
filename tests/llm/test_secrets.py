"""Spans equal those of a full search with every rule. All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from starloom.llm import secrets

PLAIN = [("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          lambda m: len(m[2]) >= 6),
         ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (_, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text or "") if ok(m)]
    return [(PLAIN[i][0], s, e) for s, i, e in sorted(found)]


def texts():
    rng = random.Random(12)
    yield from [None, "", "PassWord = 'abc123x'", "ſecret=abcdefgh toKen=abcdefgh", "apikey:x api_key: 123456", "AKIA" + "A" * 15,
                "é AKIA" + "B7" * 9, "f" * 50000, "ü" + "0a" * 12 + "g" + "0a" * 11, "token=" * 5000, "password=secret=abcdef"]
    parts = ["token", "SECRET", "pass", "wd", "word", "api", "_", "key", "=", ":", " ", '"', "'", "abc", "12345678", "AKIA", "ZZZZZZZZZ", "é", "\n"]
    for _ in range(1500):
        yield "".join(rng.choice(parts) for _ in range(rng.randrange(25)))


def test_base_spans_equal_full_search(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in ("assign", "access", "hex")]
           for r in secrets.find_secrets(df).collect()}
    assert got == {i: plain_spans(t) for i, t in rows}


def test_other_kinds():
    text = ("-----BEGIN RSA PRIVATE KEY----- ghp_" + "x1" * 18 + " xoxb-1234567890-ab eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + ".c")
    assert [k for k, _, _ in secrets.SecretScanner(secrets.RULES).scan([text])[0]] == [
        "private_key", "forge_token", "chat_token", "web_token"]


@pytest.mark.parametrize("pattern, query", [
    ("AKIA[A-Z]+", ("and", (b"aki", b"kia"))),
    ("[0-9a-f]{24,}", True),
    ("ab", True),
    ("(?:abc|xyz)\\d", ("or", (b"abc", b"xyz"))),
    ("(?:abc|x)\\d*", True),
    ("x*abc?(?:def)+", None),
])
def test_queries(pattern, query):
    got = secrets.trigram_query(pattern)
    if query is None:
        assert b"def" in secrets._trigrams(got)
    elif isinstance(query, tuple):
        assert got[0] == query[0] and set(got[1]) == set(query[1])
    else:
        assert got is query


@pytest.mark.parametrize("pattern, matches", [
    ("ab?c(?:de|f+)gh", ["acdegh", "abcffgh"]),
    ("(?i:A(?:bcd|bce)f)x{2,3}y", ["aBcEFxxy", "ABCDfxxxy"]),
    ("a[bc]{2}def", ["abcdef", "accdef"]),
    ("(?:abc)?def(?:gh|ij)*", ["def", "abcdefijgh"]),
    ("abc|de.fgh", ["abc", "de\u00e9fgh"]),
    ("a(?:bc){2}d", ["abcbcd"]),
    ("x{3}|y+zab", ["xxx", "yyzab"]),
])
def test_queries_hold_for_every_match(pattern, matches):
    query = secrets.trigram_query(pattern)
    values = [f"--{m} " for m in matches]
    assert all(re.search(pattern, v) for v in values)
    assert secrets._matching(query, secrets.TrigramIndex(secrets._trigrams(query)).postings(values), len(values)).all()


def test_web_tokens_equal_plain_search_in_linear_time():
    rng = random.Random(3)
    scanner = secrets.SecretScanner(tuple(r for r in secrets.RULES if r.name == "web_token"))
    plain = re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+")
    made_up = ["".join(rng.choice(["eyJ", "eyJ" + "a" * 10, ".", ".eyJ0123456789.", "x", " "]) for _ in range(rng.randrange(30))) for _ in range(3000)]
    assert [[s[1:] for s in found] for found in scanner.scan(made_up)] == [[m.span() for m in plain.finditer(t)] for t in made_up]
    start = time.perf_counter()
    assert scanner.scan(["eyJ" * 1_000_000 + ".eyJ"]) == [[]]
    assert time.perf_counter() - start < 5


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "token=abcdefgh")] * 2, "doc_id int, text string")
    assert [len(r.spans) for r in secrets.find_secrets(df).collect()] == [1, 1]
    assert secrets.find_secrets(df.limit(0)).collect() == []
