"""Near-duplicate groups equal a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from starloom.llm import simhash


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprints_equal_plain_count():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one\x0btwo", "É a b C", "a b c " * 3000]
    texts += [" ".join(rng.choice(["Ab", "c", "ß", "dd", "x|y"]) for _ in range(rng.randrange(300))) for _ in range(50)]
    assert [simhash.fingerprint(t) for t in texts] == [
        p - (1 << 64) if p >> 63 else p for p in map(plain_fingerprint, texts)]


def _check_links(spark, prints, max_bits):
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                               "node bigint, fingerprint bigint")
    close = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits
    links = {(r.a, r.b) for r in simhash.fingerprint_links(df, max_bits).collect()}
    assert all(close(a, b) for a, b in links)
    got = {r.node: r.component for r in simhash.connected_components(
        spark.createDataFrame(list(links) or [(0, 0)], "a bigint, b bigint")).collect()}
    assert {n: got.get(n, n) for n in range(len(prints))} == plain_components(range(len(prints)), close)


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(30):  # groups of fingerprints up to 3 flips apart, some in one posting
        seed = rng.getrandbits(64)
        prints |= {seed} | {seed ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))) for _ in range(6)}
    for max_bits in (1, 2):
        _check_links(spark, sorted(prints), max_bits)
    monkeypatch.setattr(simhash, "LARGE_POSTING", 2)
    for max_bits in (1, 2):
        _check_links(spark, sorted(prints), max_bits)


def test_groups_of_odd_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, 1), (3, base, 2), (9, base.upper(), 3), (4, None, 4), (8, "", 5), (7, "other text here", 6),
            (None, base, 7), (7, "other text here", 8)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = sorted((r.doc_id is None, r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [(False, 3, 3), (False, 4, 4), (False, 5, 3), (False, 7, 7), (False, 7, 7), (False, 8, 4),
                   (False, 9, 3), (True, None, None)]
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 4, 6, 7, 8]
    assert simhash.near_duplicates(df.where(F.lit(False))).count() == 0
