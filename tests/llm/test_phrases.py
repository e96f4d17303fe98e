"""Phrases of passages are found wherever a plain comparison of all windows finds them."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from starloom.llm import phrases

WORD = re.compile(phrases.WORD)


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_hits(docs, items, window=10):
    """(number of words, number of words hit, sorted ids of items) of each document."""
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if words and item is not None else 0):
            windows[tuple(words[i:i + n])].add(str(item))
    sizes = {len(w) for w in windows}
    for _, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        yield len(words), len(hit), sorted(found)


def compare(spark, docs, items, window=10):
    df = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id bigint, text string, passage int")
    passages = spark.createDataFrame(items, "item_id bigint, text string")
    rows = phrases.find_phrases(df, passages, window).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows], key=key) == \
        sorted([(d[0], *h) for d, h in zip(docs, plain_hits(docs, items, window))], key=key)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)
    return rows


def test_made_texts(spark):
    rng = random.Random(1)
    for letters in ("ab", "abcdefghijklmnopqrst"):
        text = lambda n: " ".join(rng.choice(letters) for _ in range(n))
        items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)]
        docs = [(i, text(rng.randrange(60)) + " " + rng.choice(items)[1] + ". " + text(rng.randrange(60))) for i in range(40)]
        compare(spark, docs, items)
        compare(spark, docs, items, window=4)


def test_odd_rows(spark):
    phrase = "One two THREE four-five six; seven eight nine ten eleven ÉTÉ"
    items = [(1, phrase), (1, phrase), (2, phrase), (None, "never found"), (3, None), (4, "?!"), (5, "lone"), (10, "lone"), (6, "a b c d e f g h i j k l")]
    docs = [(1, phrase.upper()), (1, phrase.upper()), (1, "other text"), (None, phrase), (2, None), (3, ""), (4, "never found"), (5, "so lone"),
            (6, "one two three four five six seven eight nine ten"), (7, "one two three four five six seven eight nine 10"), (8, phrase + " lone " * 3000)]
    compare(spark, docs, items)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert phrases.find_phrases(empty, nothing).count() == 0
    assert [r.n_hit for r in phrases.find_phrases(spark.createDataFrame(docs, empty.schema), nothing).collect()] == [0] * len(docs)


def test_edited_copies_are_near(spark):
    """Made-up copies with a word too many, and with the same words in another order."""
    words = [f"w{i}" for i in range(30)]
    docs = [(1, " ".join(words[:5] + ["new"] + words[5:10])), (2, " ".join(words[::-1])), (3, "w1 w2")]
    rows = compare(spark, docs, [(7, " ".join(words))])
    assert {r.doc_id: r.near_items for r in rows}[1] == ["7"] and not any(r.n_hit for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    read = lambda table, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]
    assert any(r.n_hit for r in compare(spark, read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")))
