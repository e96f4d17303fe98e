"""Which tokens of two tokenizers cover the same text, and how often each pair of tokens does so in a corpus."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.byte_bpe import PATTERN
from starloom.llm.runs import bounded_groups, take_runs
from starloom.session import stage_table

#: Characters that are tokenized and aligned at a time; a longer text goes alone.
BLOCK = 2_000_000
#: White space too long for the fast encoder's pattern.
LONG_SPACE = re.compile(r"\s{100000}")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE tokenizer file, special tokens left out.

    The file spells printable bytes as themselves and the others by the characters
    from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["id"] for t in model["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    known = {i: bytes(map(byte.__getitem__, t)) for t, i in model["model"]["vocab"].items() if i not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["model"]["merges"]]
    ids = [model["model"]["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    return [known[i] for i in range(len(known))]


@lru_cache(maxsize=4)
def _byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    tokens = byte_level_tokens(path)
    return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}), tokens


@lru_cache(maxsize=4)
def _slow_byte_level(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode(text: str, path: str) -> list[int]:
    """The byte-level ids of a text, special tokens read as plain text."""
    if len(text) > 100_000 and LONG_SPACE.search(text):
        return _slow_byte_level(path).encode(text, add_special_tokens=False).ids
    return _byte_level(path)[0].encode_ordinary(text)


@lru_cache(maxsize=4)
def _pieces(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    model = SentencePieceProcessor(model_file=path)
    spelled = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return model, [spelled(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]


class Side:
    """One tokenizer's tokens of a block of texts: their ids, and the group of common text that each belongs to."""

    def __init__(self, ids: list[list[int]], tokens: list[bytes]):
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
        self.ends = np.cumsum(np.array([len(t) for t in tokens], np.int64)[self.ids])

    def cut(self, borders: np.ndarray) -> None:
        """Cut the tokens into groups that end at ``borders``."""
        last = np.searchsorted(self.ends, borders) + 1
        self.starts = np.append(0, last[:-1])
        self.sizes = last - self.starts

    def hashes(self) -> np.ndarray:
        """A hash of each group's ids in order."""
        place = np.arange(len(self.ids)) - np.repeat(self.starts, self.sizes)
        mixed = (self.ids + 1).astype(np.uint64) * _FACTOR + place.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return np.add.reduceat(mixed ^ mixed >> np.uint64(29), self.starts)

    def spelled(self, groups: np.ndarray) -> list[str]:
        """The ids of each of ``groups`` in decimal, joined by commas."""
        return [",".join(map(str, self.ids[a:a + n].tolist())) for a, n in zip(self.starts[groups], self.sizes[groups])]

    def distinct(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct ids of ``groups``: how many each group has, the ids, and how often each occurs there."""
        owner = np.repeat(np.arange(len(groups)), self.sizes[groups])
        both, times = np.unique(owner << 32 | take_runs(self.ids, self.starts[groups], self.sizes[groups]), return_counts=True)
        return np.bincount(both >> 32, minlength=len(groups)), both & 0xFFFFFFFF, times


def align_block(texts: list[str], copies: np.ndarray, byte_level: str, pieces: str) -> dict:
    """Tokenize and align the distinct ``texts`` of one block, each of which stands for so many ``copies``.

    Groups end wherever tokens of both sides end.  As few distinct groups make up
    most text, links are worked out once for each of them.  Returned are the
    measures of each text, its groups and how often it has them, the token pairs of
    each distinct group, and how many documents hold each pair.
    """
    tokens_a = _byte_level(byte_level)[1]
    model, tokens_b = _pieces(pieces)
    spaced = [" " + t for t in texts]
    ids_a, ids_b = [_encode(t, byte_level) for t in spaced], model.encode(texts, num_threads=1)
    data = [t.encode() for t in spaced]
    same = [i for i, t in enumerate(data) if b"".join(map(tokens_b.__getitem__, ids_b[i])) == t == b"".join(map(tokens_a.__getitem__, ids_a[i]))]
    measures = np.zeros((4, len(texts)), np.int64)
    digests, empty = [""] * len(texts), np.zeros(0, np.int64)
    out = {"measures": measures, "digests": digests, "pairs": empty, "documents": empty, "owner": empty, "group": empty, "times": empty,
           "link_group": empty, "link_pair": empty, "link_times": empty}
    if not same:
        return out
    a, b = Side([ids_a[i] for i in same], tokens_a), Side([ids_b[i] for i in same], tokens_b)
    borders = np.intersect1d(a.ends, b.ends, assume_unique=True)
    a.cut(borders)
    b.cut(borders)
    ends = np.searchsorted(borders, np.cumsum([len(data[i]) for i in same])) + 1
    owner = np.repeat(np.array(same), np.diff(ends, prepend=0))
    _, first, group = np.unique(a.hashes() * _FACTOR + b.hashes(), return_index=True, return_inverse=True)

    spelled = [f"{x}|{y}" for x, y in zip(a.spelled(first), b.spelled(first))]
    parts = group.tolist()
    for i, start, end in zip(same, np.append(0, ends[:-1]).tolist(), ends.tolist()):
        digests[i] = sha256(";".join(map(spelled.__getitem__, parts[start:end])).encode()).hexdigest()
        measures[:3, i] = len(ids_a[i]), len(ids_b[i]), end - start
    np.add.at(measures[3], owner, a.sizes * b.sizes)

    # All pairs of a distinct group's distinct ids on both sides.
    (n_a, id_a, times_a), (n_b, id_b, times_b) = a.distinct(first), b.distinct(first)
    link_group = np.repeat(np.arange(len(first)), n_a * n_b)
    k = np.arange(len(link_group)) - np.repeat(np.cumsum(n_a * n_b) - n_a * n_b, n_a * n_b)
    at_a, at_b = (np.cumsum(n_a) - n_a)[link_group] + k // n_b[link_group], (np.cumsum(n_b) - n_b)[link_group] + k % n_b[link_group]
    pairs, link_pair = np.unique(id_a[at_a] << 32 | id_b[at_b], return_inverse=True)

    held, times = np.unique(owner << 32 | group, return_counts=True)
    owner, group = held >> 32, held & 0xFFFFFFFF
    n_links = np.bincount(link_group, minlength=len(first))
    holds = np.unique(np.repeat(owner, n_links[group]) << 32 | take_runs(link_pair, (np.cumsum(n_links) - n_links)[group], n_links[group]))
    documents = np.zeros(len(pairs), np.int64)
    np.add.at(documents, holds & 0xFFFFFFFF, copies[holds >> 32])
    return out | {"pairs": pairs, "documents": documents, "owner": owner, "group": group, "times": times, "link_group": link_group,
                  "link_pair": link_pair, "link_times": times_a[at_a] * times_b[at_b]}


_FLAT = ("owner", "group", "times", "link_group", "link_pair", "link_times")
_BLOCK = pa.schema([("keys", pa.list_(pa.binary())), ("measures", pa.binary()), ("digests", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())),
                    ("documents", pa.list_(pa.int64())), *[(name, pa.binary()) for name in _FLAT]])


def _align_batches(byte_level: str, pieces: str) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, copies = batch.column(1).to_pylist(), batch.column(2).to_numpy()
            for part in bounded_groups(texts, BLOCK):
                found = align_block(texts[part], copies[part], byte_level, pieces)
                row = {"keys": batch.column(0)[part].to_pylist(), "measures": found["measures"].tobytes(), "digests": found["digests"],
                       "pairs": found["pairs"], "documents": found["documents"], **{n: found[n].astype(np.uint32).tobytes() for n in _FLAT}}
                yield pa.RecordBatch.from_pylist([row], schema=_BLOCK)
    return align


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The measures of each text, now that the counts of its token pairs are known."""
    for batch in batches:
        for row in batch.to_pylist():
            flat = {n: np.frombuffer(row[n], np.uint32).astype(np.int64) for n in _FLAT}
            counts = np.array([c["n"] for c in row["counts"] or []], np.int64)
            best = np.array([c["best"] for c in row["counts"] or []], np.int64)
            groups, total = int(flat["link_group"].max(initial=-1)) + 1, [np.zeros(len(row["keys"]), np.int64) for _ in range(2)]
            for values, sums in zip((best, counts), total):
                of_group = np.zeros(groups, np.int64)
                np.add.at(of_group, flat["link_group"], values[flat["link_pair"]] * flat["link_times"])
                np.add.at(sums, flat["owner"], of_group[flat["group"]] * flat["times"])
            measures = np.frombuffer(row["measures"], np.int64).reshape(4, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.binary()), *[pa.array(v) for v in (*measures, *total)], pa.array(row["digests"], pa.string())],
                names=["key", *MEASURES, "groups_sha256"])


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure how the tokens of two tokenizers line up in each document.

    ``byte_level`` is the file of a byte-level BPE tokenizer (A), applied to a space
    and the text; ``pieces`` that of a SentencePiece model (B), which adds the space
    itself.  Tokens are cut into groups wherever tokens of both end.  Each A token is
    linked with each B token of its group; a pair's count is the number of documents in which it is linked.

    Returns per document ``id``, the numbers of A tokens, B tokens, groups and links (``n_a``, ``n_b``, ``n_groups``,
    ``n_links``), ``n_best``, the links whose pair has the highest count of all pairs with its A token, ``count_sum``,
    the sum of counts over links, and ``groups_sha256``, a digest of the ids as ``a1,a2|b1;a3|b2,b3``.

    Equal texts are brought together, tokenized once and counted as often as they
    occur, however many rows share one.  NULL and empty texts, and texts that the B
    tokens do not spell in full, have no tokens: zeros and an empty digest.  Every row is returned, repeated rows
    and rows without id too.
    """
    key = F.unhex(F.sha2(F.col(text), 256))
    texts = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count("*").alias("copies")) \
        .select(F.unhex(F.sha2("text", 256)).alias("key"), "text", "copies")
    flat = ", ".join(f"`{n}` binary" for n in _FLAT)
    blocks = stage_table(texts.mapInArrow(_align_batches(byte_level, pieces), "`keys` array<binary>, measures binary, digests array<string>, "
                                          f"pairs array<bigint>, documents array<bigint>, {flat}")
                         .withColumn("block", F.monotonically_increasing_id()), "aligned")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "pair")) \
        .select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.documents").alias("documents"))
    counts = stage_table(held.groupBy("pair").agg(F.sum("documents").alias("n")).withColumn("a", F.shiftright("pair", 32)), "pair_counts")
    top = counts.groupBy("a").agg(F.max("n").alias("top"))  # a row per token of A
    scored = counts.join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).cast("int").alias("best"))
    back = held.join(scored, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("counts"))
    measured = stage_table(blocks.drop("pairs", "documents").join(back, "block", "left").drop("block").mapInArrow(
        _measure_batches, "key binary, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", groups_sha256 string"), "measured")
    return docs.select(F.col(id), key.alias("key")).join(measured, "key", "left").select(
        id, *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
