"""Byte-level BPE: texts to token ids and back, with merges done on whole matrices of words."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from starloom.llm.runs import KnownRuns, bounded_groups, take_runs

#: How texts are split before merging; no token crosses these borders.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces with more bytes than this are merged one by one with a heap.
WIDEST = 256
REMEMBERED_PIECES = 1_000_000
_NONE = np.iinfo(np.int32).max


class PairTable:
    """Hash table from pairs of token ids to the id of the token that both together spell."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(pairs)).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NONE, np.int32)
        slot, left = self._slot(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self.keys[slot[left]] < 0]
            self.keys[slot[free]], self.values[slot[free]] = pairs[free], merged[free]
            left = left[self.keys[slot[left]] != pairs[left]]
            slot[left] = slot[left] + 1 & self.mask

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The id of each merged pair; a very high number where there is none or an id is negative."""
        pairs = first.astype(np.int64) << 32 | second.astype(np.int64)
        slot = self._slot(pairs)
        held = self.keys[slot]
        out = np.where(held == pairs, self.values[slot], _NONE)
        out[(first < 0) | (second < 0)] = _NONE
        left = np.flatnonzero((held != pairs) & (held >= 0) & (first >= 0) & (second >= 0))
        while len(left):
            slot[left] = slot[left] + 1 & self.mask
            held = self.keys[slot[left]]
            out[left[held == pairs[left]]] = self.values[slot[left[held == pairs[left]]]]
            left = left[(held != pairs[left]) & (held >= 0)]
        return out


class ByteBpe:
    """A vocabulary of byte strings whose ids are also their merge ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 2).T)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.split = regex.compile(PATTERN).findall
        self.known = KnownRuns(self._merge, REMEMBERED_PIECES)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of each piece as far as they go."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(d) for d in data])
        flat = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        starts, counts = np.cumsum(sizes) - sizes, sizes.copy()
        # The merged ids take the first places of their piece in ``flat``.
        width = 1
        while width <= WIDEST:
            rows = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for part in np.array_split(rows, max(1, len(rows) * width // 2_000_000)):
                self._merge_rows(flat, starts, counts, part, width)
            width *= 2
        for i in np.flatnonzero(sizes > width // 2):
            merged = self._merge_long(flat[starts[i]:starts[i] + sizes[i]])
            flat[starts[i]:starts[i] + len(merged)], counts[i] = merged, len(merged)
        return take_runs(flat, starts, counts).astype(np.uint32), counts

    def _merge_rows(self, flat: np.ndarray, starts: np.ndarray, counts: np.ndarray, rows: np.ndarray, width: int) -> None:
        """Merge pieces of up to ``width`` bytes as rows of a matrix, padded with -1.

        In each round every row merges its leftmost pair of the lowest rank and
        so gets one place shorter; rows without a pair leave the matrix.
        """
        column = np.arange(width)
        inside = column < counts[rows, None]
        ids = np.where(inside, flat[np.where(inside, starts[rows, None] + column, 0)], -1)
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = lowest == _NONE
            if done.any():
                inside = ids[done] >= 0
                counts[rows[done]] = inside.sum(axis=1)
                flat[(starts[rows[done], None] + column[:ids.shape[1]])[inside]] = ids[done][inside]
                rows, ids, ranks, at, lowest = rows[~done], ids[~done], ranks[~done], at[~done], lowest[~done]
                if not len(rows):
                    break
            row, at = np.arange(len(rows)), at[:, None]
            keep = column[:ids.shape[1] - 1]
            ids = np.take_along_axis(ids, keep + (keep > at), axis=1)
            at = at[:, 0]
            ids[row, at] = lowest
            keep = keep[:-1]
            ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
            for pair in (at - 1, at):  # the pairs on both sides of the merged one
                some = (pair >= 0) & (pair < ranks.shape[1])
                r, p = row[some], pair[some]
                ranks[r, p] = self.pairs.find(ids[r, p], ids[r, p + 1])

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge one long piece: a heap yields the leftmost pair of the lowest rank."""
        ids, after = ids.tolist(), list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        first = self.pairs.find(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        rank_at = [*first, _NONE]
        heap = [(rank, i) for i, rank in enumerate(first) if rank != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue
            gone = after[i]
            ids[i], after[i], rank_at[gone], ids[gone] = rank, after[gone], _NONE, -1
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    follower = after[j]
                    rank_at[j] = int(self.pairs.find(np.array([ids[j]]), np.array([ids[follower]]))[0]) if follower < len(ids) else _NONE
                    if rank_at[j] != _NONE:
                        heapq.heappush(heap, (rank_at[j], j))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.known.take([self.split(t) for t in texts])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` spell."""
        return take_runs(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> ByteBpe:
    """One vocabulary per Python worker, which later tasks use again."""
    return ByteBpe(path)


def encode_column(path: str):
    """A function of a text column that gives its token ids as little-endian 32-bit numbers in a binary column.

    ``path`` names a file of ranks on every machine.  Text that looks like a
    special token is ordinary text.  NULL gives no ids (empty bytes).
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        values = [t or "" for t in texts]
        return pd.Series([ids.astype("<u4").tobytes() for part in bounded_groups(values)
                          for ids in _vocabulary(path).encode(values[part])], dtype=object)
    return encode


def decode_column(path: str):
    """A function of a column of ids, as :func:`encode_column` gives them, that returns the bytes they spell."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([_vocabulary(path).decode(np.frombuffer(i or b"", "<u4")) for i in ids], dtype=object)
    return decode
