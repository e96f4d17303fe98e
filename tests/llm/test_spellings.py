"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from starloom.llm import spellings


def one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, least_ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_change(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= least_ratio * counts[w]:
            form[w] = best
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None


def test_variants_equal_all_pairs(spark):
    rng = random.Random(1)
    words = []
    for letters in ("ab", "abcdé", "abcdefghijklmnopqrstuvwxyzß"):
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(rng.randrange(6, 13)))
            for times in (300, 30, 3, 2):
                words += [word] * times
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
    words += [None, "", "single"] * 3 + ["lonely word", "𝒳𝒴𝒵abcdé", "𝒳𝒴𝒵abcde"] * 2 + ["a" * 3000] * 2 + ["a" * 2999 + "b"] * 20
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    rows = [tuple(r) for r in spellings.spelling_variants(df).collect()]
    key = lambda r: r[0]
    assert sorted(rows, key=key) == sorted(plain_variants(words), key=key)
    assert spellings.spelling_variants(df.limit(0)).count() == 0


def test_pivots_are_the_cheapest_disjoint_pairs():
    costs = np.random.default_rng(2).integers(0, 50, (300, 7)).astype(float)
    first, second = spellings.pivots(costs)
    for row, a, b in zip(costs, first, second):
        assert b - a >= 2 and row[a] + row[b] == min(row[i] + row[j] for i, j in combinations(range(7), 2) if j - i >= 2)


def test_words_of_texts(spark):
    df = spark.createDataFrame([("Écoles d'ÉTÉ, naïve-NAÏVE x7y ßÿ÷",), (None,)], "text string")
    rows = [r.w for r in df.select(spellings.words_of(df.text).alias("w")).collect()]
    assert rows == [["Écoles", "d", "ÉtÉ", "naïve", "naÏve", "x", "y", "ßÿ÷"], None]
