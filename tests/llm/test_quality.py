"""Text statistics equal a plain count; cutoffs keep their promise on labelled documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a b c d e", " a b c d e a b c d e\x0b\x0cf \r\n", "ü𝄞 # | <b>\na\n a\na", "x\x00y z  w",
             "w " * 20000, "a b c d e f " * 2000]
    texts += ["".join(rng.choice("ab \n\t#|ß") for _ in range(rng.randrange(200))) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    got = {r.doc_id: tuple(r[c] for c in quality.STATISTICS) for r in quality.add_text_statistics(df).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}


def test_binomial_chances(spark):
    cases = [(0, 10, 0.1), (3, 100, 0.1), (40, 5000, 0.01), (900, 100000, 0.01), (9000, 10**6, 0.01)]
    for k, n, p in cases:
        exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p)
                                   + (n - j) * math.log1p(-p)) for j in range(k + 1))
        got = spark.range(1).select(quality.binomial_cdf(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-6), (k, n, p)


def made_documents(rng, n, first=0):
    """Made-up documents: one in five is junk full of symbols."""
    for i in range(first, first + n):
        junk = rng.random() < 0.2
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) + ("$$%" if junk else "") for _ in range(30)]
        if not junk and rng.random() < 0.002:
            words[0] = "####" * 10
        yield i, " ".join(words), "en" if i % 3 else None, 0 if junk else 1


def test_few_good_documents_are_rejected(spark):
    rows = list(made_documents(random.Random(4), 6000))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 4500], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    held_out = [r for r in rows if r[0] >= 4500]
    good, junk = [r for r in held_out if r[3]], [r for r in held_out if not r[3]]
    assert sum(not kept[r[0]] for r in good) <= 0.05 * len(good)
    assert not any(kept[r[0]] for r in junk)


def test_without_labels_only_fixed_rules_reject(spark):
    docs = spark.createDataFrame([(1, "a b", "en", 5), (2, "a$ " * 3 + "b c d e f g h i j k", "en", 6), (None, None, None, 7)],
                                 "doc_id bigint, text string, lang string, kept int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(docs, labels).collect()}
    assert got == {1: (True, False), 2: (False, True), None: (True, False)}
    assert sorted(r.kept for r in quality.drop_low_quality(docs, labels).collect()) == [6, 7]
    assert quality.judge_quality(docs.limit(0), labels).count() == 0


def test_each_row_is_judged_by_its_own_text(spark):
    good = " ".join("abcdefghijkl")
    docs = spark.createDataFrame([("en", "a b", 1, 0), ("en", good, 1, 1), ("en", good, 1, 2), (None, "", 2, 3), (None, None, None, 4)],
                                 "lang string, text string, doc_id bigint, stratum int")
    left = quality.drop_low_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert left.columns == docs.columns and sorted(r.stratum for r in left.collect()) == [1, 2, 4]
    assert quality.drop_low_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")).count() == 0


def test_rows_dropped_are_those_rejected(spark):
    rows = list(made_documents(random.Random(5), 3000))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where("kept").collect()}
    assert 0 < len(kept) < 3000 and {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()} == kept
