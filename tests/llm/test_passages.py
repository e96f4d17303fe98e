"""Repeated passages are found, exact and edited, and nothing else."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm import passages


def test_word_hashes_tell_words_apart():
    texts = ["a b a", "", " b\x0b\tab\n", "ü ü a"]
    words, bounds = passages.word_hashes(texts)
    plain = [w for t in texts for w in passages.WORD.findall(t)]
    assert bounds.tolist() == [0, 3, 3, 5, 8]
    assert len({(w, int(h)) for w, h in zip(plain, words)}) == len(set(plain)) == len(set(words.tolist()))


def test_equal_stretches_share_a_seed():
    rng = np.random.default_rng(1)
    least = passages.SEED_WORDS + passages.SEED_WINDOW - 1
    for _ in range(50):
        common = rng.integers(0, 1 << 60, least).astype(np.uint64)
        texts = [np.concatenate([rng.integers(0, 1 << 60, rng.integers(40)).astype(np.uint64), common,
                                 rng.integers(0, 1 << 60, rng.integers(40)).astype(np.uint64)]) for _ in range(2)]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        places, hashes = passages.seeds(np.concatenate(texts), bounds)
        assert set(hashes[places < bounds[1]].tolist()) & set(hashes[places >= bounds[1]].tolist())


def plain_best_chain(a, b, n):
    score = []
    for i in range(len(a)):
        score.append(n[i] + max([0] + [score[j] - passages.GAP_COST * (a[i] - a[j] - n[j] + b[i] - b[j] - n[j])
                                       for j in range(i) if a[j] + n[j] <= a[i] and b[j] + n[j] <= b[i]]))
    return max(score)


def test_chains_equal_full_search():
    rng = np.random.default_rng(2)
    for _ in range(200):
        m = int(rng.integers(1, 12))
        a, b, n = np.sort(rng.integers(0, 60, m)), rng.integers(0, 60, m), rng.integers(1, 12, m)
        chains = passages.chain(a, b, n)
        assert sorted(i for c in chains for i in c) == list(range(m))
        first = chains[0]
        for i, j in zip(first, first[1:]):
            assert a[i] + n[i] <= a[j] and b[i] + n[i] <= b[j]
        gaps = sum(a[j] - a[i] - n[i] + b[j] - b[i] - n[i] for i, j in zip(first, first[1:]))
        assert abs(sum(n[i] for i in first) - passages.GAP_COST * gaps - plain_best_chain(a, b, n)) < 1e-9


def made_words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(3)
    shared, edited, short = made_words(rng, 60), made_words(rng, 120), made_words(rng, 30)
    changed = [w for i, w in enumerate(edited) if i % 40 != 7]
    changed[50] = "other"
    own = lambda n=80: made_words(rng, n)
    long_text = own(30000)
    docs = {1: own() + shared + own(), 2: shared + own(), 3: own() + shared, 4: own() + edited + own(), 5: changed + own(),
            6: own() + short + own(), 7: own() + short, 8: own(), 9: [], 10: long_text, 11: long_text[20000:] + own(), 12: ["x"] * 3000}
    rows = [(i, " ".join(w), 0) for i, w in docs.items()] + [(13, None, 1), (None, " ".join(shared), 1), (14, " ".join(shared), 1),
                                                            (14, "again", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, place int")
    found = passages.repeated_passages(df).collect()
    assert {(r.doc_id, r.source_doc_id) for r in found} == {(2, 1), (3, 1), (3, 2), (5, 4), (11, 10)}
    for r in found:
        x, y = docs[r.doc_id][r.start_word:r.end_word], docs[r.source_doc_id][r.source_start:r.source_end]
        if r.doc_id != 5:
            assert x == y and len(x) in (60, 10000)
        else:
            assert x == changed and y == edited and abs(r.similarity - 116 / 120) < 1e-9
    left = {r.place and (r.doc_id, r.text) or r.doc_id: r.text for r in passages.drop_repeated_passages(df).collect()}
    assert len(left) == len(rows)
    assert left[1] == rows[0][1] and left[2] == " ".join(docs[2][60:]) and left[5] == " ".join(docs[5][len(changed):])
    assert left[3].split() == docs[3][:80] and left[8] == rows[7][1]
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_long_runs_are_equal_only_for_equal_words():
    words = np.random.default_rng(4).integers(0, 1 << 32, 200).astype(np.uint64)
    words[100:160] = words[10:70]
    runs = passages.long_runs(words)
    assert len(runs) == 200 - passages.LEAST_WORDS + 1 and len(passages.long_runs(words[:49])) == 0
    equal = {(i, j) for i in range(len(runs)) for j in range(i) if runs[i] == runs[j]}
    assert equal == {(100 + i, 10 + i) for i in range(60 - passages.LEAST_WORDS + 1)}


def test_passage_whose_parts_others_hold(spark):
    """Two documents share a passage; every part of it also stands in earlier and in later ones, each part too short to count."""
    rng = random.Random(5)
    own = lambda n=40: made_words(rng, n)
    shared = own(90)
    parts = [shared[i:i + 30] for i in (0, 30, 60)] + [shared[i:i + 30] for i in (15, 45)]
    docs = [own() + p + own() for p in parts] + [own() + shared + own(), own(), own() + shared] + [own() + p + own() for p in parts]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id bigint, text string")
    found = passages.repeated_passages(df).collect()
    assert [(r.doc_id, r.source_doc_id, r.start_word, r.end_word, r.similarity) for r in found] == [(7, 5, 40, 130, 1.0)]


def test_edited_passages(spark):
    """Passages of 50 words with one word changed, and with every eighth word changed."""
    rng = random.Random(6)
    docs = []
    for every in (25, 8):
        for _ in range(60):
            shared = made_words(rng, 50)
            edited = [made_words(rng, 1)[0] if i % every == every - 1 and i < 49 else w for i, w in enumerate(shared)]
            docs += [made_words(rng, 40) + w + made_words(rng, 40) for w in (shared, edited)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id bigint, text string")
    found = {(r.doc_id, r.source_doc_id): r for r in passages.repeated_passages(df).collect()}
    assert found.keys() == {(i + 1, i) for i in range(0, len(docs), 2)}
    assert all((r.start_word, r.end_word, r.source_start, r.source_end) == (40, 90, 40, 90) for r in found.values())


def test_edited_passage_whose_runs_others_hold(spark):
    """Many earlier and later documents hold short parts of a passage that two documents share with changes."""
    rng = random.Random(7)
    shared = made_words(rng, 60)
    parts = [shared[i:i + 20] for i in (0, 10, 20, 30, 40)]
    edited = [w if i % 20 != 15 else "other" for i, w in enumerate(shared)]
    around = [[made_words(rng, 40) + p + made_words(rng, 40) for p in parts for _ in range(20)] for _ in range(2)]
    docs = around[0] + [made_words(rng, 40) + shared, made_words(rng, 40) + edited] + around[1]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id bigint, text string")
    found = passages.repeated_passages(df).collect()
    assert {(r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in found} == {(101, 100, 40, 100)}


def test_rows_that_occur_twice(spark):
    rng = random.Random(8)
    shared, own = " ".join(made_words(rng, 60)), " ".join(made_words(rng, 30))
    rows = [(1, shared)] * 2 + [(2, f"{shared} {own}")] * 2 + [(3, None)] * 2 + [(4, shared), (4, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [(r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in passages.repeated_passages(df).collect()] == [(2, 1, 0, 60)]
    left = [tuple(r) for r in passages.drop_repeated_passages(df).collect()]
    key = lambda r: (r[0], r[1] or "")
    assert sorted(left, key=key) == sorted(rows[:2] + [(2, own)] * 2 + rows[4:], key=key)
