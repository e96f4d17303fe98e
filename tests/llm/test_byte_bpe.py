"""Ids equal those of tiktoken with the same ranks, and decode to the same bytes."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from starloom.llm import byte_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(11)
    yield from ["", " ", "a", "  \n\n x", "It's we'LL <|endoftext|>", "\x1c\x1d\x85\xa0  ​ x", "漢字かな 🎉👨‍👩‍👧 é́", "ab" * 700,
                "x" * 5000, " " * 3000 + "y", "7" * 300, "\0\x01"]
    alphabet = ["a", "e", "the", "ing", " ", "  ", "\n", "\t", "'s", "9", "é", "ß", "漢", "!", "|", "\x1e", "\xa0", "　", "🎉", "Z"]
    for _ in range(1500):
        yield "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
    for start in range(0, 0x30000, 997):  # characters of all kinds
        yield " ".join(chr(c) for c in range(start, start + 997, 13) if not 0xD800 <= c < 0xE000)


@pytest.mark.parametrize("remembered", [10, 10**6])
def test_ids_equal_tiktoken(path, plain, monkeypatch, remembered):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", remembered)
    vocabulary, values = byte_bpe.ByteBpe(path), list(texts())
    for i in range(0, len(values), 100):
        for text, ids in zip(values[i:i + 100], vocabulary.encode(values[i:i + 100])):
            assert ids.tolist() == plain.encode_ordinary(text), ascii(text[:80])
            assert vocabulary.decode(ids) == text.encode()


def test_columns(spark, path, plain):
    values = [None, *list(texts())[:200]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(values)], "doc_id int, text string")
    df = df.withColumn("ids", byte_bpe.encode_column(path)("text")).withColumn("decoded", byte_bpe.decode_column(path)("ids"))
    for r in df.collect():
        assert bytes(r.ids) == np.array(plain.encode_ordinary(r.text or ""), "<u4").tobytes()
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256((r.text or "").encode()).digest()
