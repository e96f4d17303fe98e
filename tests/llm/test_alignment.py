"""Token alignment equals a plain walk over both token sequences."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm import alignment, queries

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@cache
def tokenizers():
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PIECES), alignment.byte_level_tokens(BYTE_LEVEL)


def plain_groups(text):
    """(A ids, B ids) of each group, by stepping through the bytes of both tokens' texts."""
    a, b, tokens = tokenizers()
    sides = [[(i, len(tokens[i])) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]]
    if not text or len({sum(n for _, n in s) for s in sides} | {len(text.encode()) + 1}) > 1:
        return []
    ends = []
    for side in sides:
        at = 0
        ends.append([at := at + n for _, n in side])
    groups, starts = [], [0, 0]
    for border in sorted(set(ends[0]) & set(ends[1])):
        cut = [e.index(border) + 1 for e in ends]
        groups.append(tuple([i for i, _ in side[s:c]] for side, s, c in zip(sides, starts, cut)))
        starts = cut
    return groups


def plain_rows(docs):
    groups = [plain_groups(text or "") for _, text in docs]
    count, top = Counter(), defaultdict(int)
    for found in groups:
        count.update({(x, y) for a, b in found for x in a for y in b})
    for (x, _), n in count.items():
        top[x] = max(top[x], n)
    for (i, _), found in zip(docs, groups):
        links = [(x, y) for a, b in found for x in a for y in b]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links), sum(count[p] == top[p[0]] for p in links),
               sum(count[p] for p in links), hashlib.sha256(spelled.encode()).hexdigest() if found else "")


def test_odd_texts(spark):
    texts = ["tokens line up", "tokens line up", "tokens  line\tup", "ünï 中文 字 🙂🙂 ﬁ", "<|endoftext|> </s> <0x41>", "!" * 3000, "x" * 500, " ", "", None,
             "▁ under", "a\u0000b", "tokens line up again"]
    docs = list(enumerate(texts)) + [(0, texts[0]), (None, texts[3])]
    df = spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, copies int")
    rows = [tuple(r) for r in alignment.align_tokenizers(df, BYTE_LEVEL, PIECES).collect()]
    assert Counter(rows) == Counter(plain_rows(docs))
    assert alignment.align_tokenizers(df.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in queries.aligned_tokens(spark, folder).collect()) == Counter(plain_rows(docs))


def test_long_white_space():
    text = "x" + " " * 1_000_000 + "\n" * 1_000_000 + "y"
    found = alignment.align_block([text], np.array([1]), BYTE_LEVEL, PIECES)
    assert found["measures"][0, 0] == len(alignment._slow_byte_level(BYTE_LEVEL).encode(" " + text, add_special_tokens=False).ids)
