"""Packing loses no piece, leaves no gap and reaches the optimum that a full search finds."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing


def fewest_bins(lengths, capacity):
    """Full search over all ways to fill bins, for a few pieces."""
    @lru_cache(None)
    def search(left, room):
        if not left:
            return 0
        return min(search(left[:i] + left[i + 1:], room - n) if n <= room else
                   1 + search(left[:i] + left[i + 1:], capacity - n) for i, n in enumerate(left) if n not in left[:i])
    return search(tuple(sorted(lengths)), 0)


def check_plan(counts, capacity, plan):
    used = np.zeros_like(counts)
    for pattern, times in plan:
        assert times > 0 and sum(pattern) <= capacity
        used += np.bincount(pattern, minlength=len(counts)) * times
    assert (used == counts).all()
    return sum(times for _, times in plan)


def test_plans_are_optimal():
    rng = random.Random(6)
    for _ in range(150):
        capacity = rng.randrange(5, 30)
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(9))]
        counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
        assert check_plan(counts, capacity, packing.plan_sequences(counts, capacity)) == fewest_bins(lengths, capacity)


@pytest.mark.parametrize("capacity, lengths", [(31, [11, 11, 8, 8, 6, 6, 6, 6]), (2048, [727, 529, 396, 396] * 2)])
def test_equally_long_pieces_fill_sequences(capacity, lengths):
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    assert check_plan(counts, capacity, packing.plan_sequences(counts, capacity)) == 2


@pytest.mark.parametrize("sequences", [30, 100, 400])
def test_cut_sequences_are_put_together_again(sequences):
    rng = np.random.default_rng(sequences)
    cuts = [np.sort(rng.choice(np.arange(1, 2048), rng.integers(1, 6), replace=False)) for _ in range(sequences)]
    lengths = np.concatenate([np.diff([0, *c, 2048]) for c in cuts])
    counts = np.bincount(lengths, minlength=2049).astype(np.int64)
    assert check_plan(counts, 2048, packing.plan_sequences(counts, 2048)) == sequences


def test_dominated_fillings_are_left_out():
    def found(lengths, room, waste):
        return [f for f in packing._all_fillings(np.bincount(lengths, minlength=room + 1), room, waste) if f is not None]
    assert found([7, 6, 3], 10, 10) == [(7, 3)]
    assert found([5, 4, 2, 2], 8, 8) == [(5, 2), (4, 2, 2)]
    assert found([5, 4, 2, 2], 8, 0) == [(4, 2, 2)]
    assert found([9], 8, 8) == [()]


@pytest.mark.parametrize("times", [1, 1000])
def test_large_plans_are_close_to_full(times):
    rng = np.random.default_rng(7)
    counts = np.bincount(np.minimum(2048, rng.lognormal(5.5, 1, 20000).astype(int) + 1), minlength=2049) * times
    used = check_plan(counts, 2048, packing.plan_sequences(counts, 2048))
    assert used <= 1.001 * -(-int(counts @ np.arange(2049)) // 2048) + 1


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    rng = random.Random(8)
    texts = ["", " ", "\x01", "a <|endoftext|>b", "ΑΣ ΣΑ", "İI", "don't  STOP now\xa0\x1c é ́", "ab" * 3000]
    texts += ["".join(rng.choice("aB é'1\n\t|!́漢\x01\x85") for _ in range(rng.randrange(90))) for _ in range(300)]
    texts += [" ".join(f"a{chr(c)}b{chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
              for start in range(0, 0x20000, 64)]
    encoder, plain = packing.WordEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    for i in range(0, len(texts), 40):
        assert [x.tolist() for x in encoder.encode(texts[i:i + 40])] == [
            e.ids for e in plain.encode_batch(texts[i:i + 40], add_special_tokens=False)]


def test_sequences_hold_every_document(spark, tokenizer):
    rng = random.Random(9)
    texts = [None, "", "word " * 700] + [" ".join(rng.choice(["one", "two", "three"]) for _ in range(rng.randrange(60)))
                                         for _ in range(120)]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, piece int")
    packed = packing.pack_pieces(packing.stage_table(packing.token_pieces(docs, tokenizer, 64, with_ids=True), "pieces"), 64)
    rows = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, np.uint32).tolist() for r in packing.join_sequences(packed).collect()}
    for r in rows:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == np.frombuffer(r.ids, np.uint32).tolist()
    for s, ids in sequences.items():
        spans = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and len(ids) <= 64
    plain = Tokenizer.from_file(tokenizer)
    whole = sorted((i // 2, len(plain.encode(t or "").ids) + 1) for i, t in enumerate(texts))
    assert sum(r.length for r in rows) == sum(n for _, n in whole)
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0
