"""Query results equal plain recomputations in Python, over ordinary and odd documents."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from test_pii import PLAIN, plain_spans as plain_personal_data
from test_quality import plain_statistics
from test_secrets import plain_spans as plain_secrets
from test_simhash import plain_fingerprint
from test_urls import plain_rule
from tokenizers import Tokenizer

from starloom.llm import byte_bpe, queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def digest(spans):
    return hashlib.sha256(",".join(":".join(map(str, s)) for s in spans).encode()).hexdigest()


def test_quality_statistics(spark, folder, texts):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        stats = plain_statistics(texts[r.doc_id])
        assert tuple(r)[1:6] == stats
        assert r.base_failed == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0]) and not (r.kept and r.base_failed)


def test_secrets(spark, folder, texts):
    for r in queries.secret_spans(spark, folder).collect():
        spans = plain_secrets(texts[r.doc_id])
        assert r.base_sha256 == digest(spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
        assert {":".join(map(str, s)) for s in spans} <= set(r.spans.split(","))


def test_personal_data(spark, folder, texts):
    for r in queries.personal_data(spark, folder).collect():
        spans = list(plain_personal_data(texts[r.doc_id]))
        assert r.base_sha256 == digest(spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in spans) for k in PLAIN)


def test_fingerprints(spark, folder, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = defaultdict(set)
    for r in queries.simhash_groups(spark, folder).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        groups[r.component_id].add(r.doc_id)
    of = {i: c for c, ids in groups.items() for i in ids}
    assert all(c == min(ids) for c, ids in groups.items())
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                assert of[a] == of[b]


def test_packing(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, start in enumerate(range(0, len(ids), 2048)):
            r, part = pieces[i].pop(n), ids[start:start + 2048]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
        assert not pieces[i]
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(spans[-1]) <= 2048
    assert len(sequences) <= 1 + -(-sum(n for s in sequences.values() for _, n in s) // 2048)


def test_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {html: i for i, html in sorted(pages.items())}
    rows = queries.archived_pages(spark, folder).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        html = pages[r.page_id]
        full = last[html]
        assert tuple(r)[1:] == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
                                "response" if full == r.page_id else "revisit", None if full == r.page_id else full, True)


def test_encoding(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in queries.encoded_documents(spark, folder).collect():
        ids = np.array(plain.encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest())


def test_urls(spark, folder):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in queries.url_verdicts(spark, folder).collect():
        host, path, rule, verdict = plain_rule(pages[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])


def test_vectors(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    sound = [i for i, v in sorted(rows.items()) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    x = np.array([rows[i] for i in sound], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = dict(zip(sound, (x @ x.T >= 0.95).sum(axis=1) - 1))
    got = queries.vector_groups(spark, folder).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: links.get(i, 0) for i in rows}
    assert all(r.kept == (r.vec_id == r.component_id) and (r.n_links or r.kept) for r in got)


def test_passages(spark, folder, texts):
    for r in queries.repeated_passages(spark, folder).collect():
        words = [(texts[i] or "").encode().split()[a:b] for i, a, b in
                 [(r.doc_id, r.start_word, r.end_word), (r.source_doc_id, r.source_start, r.source_end)]]
        assert min(map(len, words)) >= 50 and r.source_doc_id < r.doc_id
        assert len(set(words[0]) & set(words[1])) >= 0.6 * len(set(words[0]))
