"""Passages that repeat across documents, found by chaining shared word runs and aligning the chains."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.runs import bounded_groups
from starloom.session import stage_table

SEED_WORDS = 5
#: Of this many word runs in a row, the one with the smallest hash is a seed.
SEED_WINDOW = 16
#: Least words of a passage, and the least share of words that agree.
LEAST_WORDS, LEAST_SIMILARITY = 50, 0.8
GAP_COST = 0.25
#: Most words between two parts of one chain.
LONGEST_GAP = 32
#: Words beside a chain that its passage may reach into; a chain too short for a passage may reach further.
MARGIN = SEED_WINDOW + SEED_WORDS
#: A word run with up to this many places links all of its documents with each other.
RARE_PLACES = 16
#: Word runs are compared in separate parts, one for so many words of all texts, but at least ``LEAST_BUCKETS``.
BUCKET_WORDS, LEAST_BUCKETS = 200_000, 256
#: Least agreeing words in the shared runs of a chain; chains with fewer are chance meetings of common words.
LEAST_MATCH = 8
#: Distances at which two frequent runs together count as one rarer run.
SPREADS = (8, 16, 24, 32, 40)
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_NONE = np.uint64(2**64 - 1)
_KNOWN_POWERS = 1 << 18


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return _first_powers(factor)[:n] if n <= _KNOWN_POWERS else np.cumprod(np.append(np.uint64(1), np.full(n - 1, factor)))


@lru_cache
def _first_powers(factor: np.uint64) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(_KNOWN_POWERS - 1, factor)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in order, and the number of words before each text and after all.

    Words are runs without ASCII white space.
    """
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_FACTOR, len(data)), out=sums[1:])
    hashes = _mixed((sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first])
    starts = np.cumsum([1] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(first, starts)


def word_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_WORDS`` words from each place on, the greatest number where they reach into the next text."""
    n = max(0, len(words) - SEED_WORDS + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        runs = runs * _FACTOR + words[k:k + n]
    runs = _mixed(runs)
    for k in range(1, SEED_WORDS):
        crossing = bounds[1:-1] - k
        runs[crossing[(crossing >= 0) & (crossing < n)]] = _NONE
    return runs


def _over_windows(choose: Callable, values: np.ndarray) -> np.ndarray:
    """The least or greatest of each ``SEED_WINDOW`` values in a row, from those of ever longer parts."""
    size = 1
    while size < SEED_WINDOW:
        step = min(size, SEED_WINDOW - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def _least_around(runs: np.ndarray) -> np.ndarray:
    """Which runs are seeds."""
    if not len(runs):
        return np.zeros(0, bool)
    around = np.concatenate([np.full(SEED_WINDOW - 1, _NONE), runs, np.full(SEED_WINDOW - 1, _NONE)])
    return (_over_windows(np.maximum, _over_windows(np.minimum, around)) == runs) & (runs != _NONE)


def seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the seeds among ``words``, and their hashes.

    Each run of ``SEED_WORDS`` words inside one text has a hash; it is a seed if
    no run in some window of ``SEED_WINDOW`` runs around it has a smaller one.
    Equal stretches of ``SEED_WORDS`` + ``SEED_WINDOW`` - 1 words therefore share a seed.
    """
    runs = word_runs(words, bounds)
    places = np.flatnonzero(_least_around(runs))
    return places, runs[places]


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each document's text, and its words as one binary value, 32 hashed bits per word."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for part in bounded_groups(texts, _KNOWN_POWERS // 2):
            words, bounds = word_hashes(texts[part])
            short = words.astype(np.uint32)
            digests = [blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts[part]]
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(digests, pa.binary()), pa.array(
                [short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], names=["doc", "digest", "words"])


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Parts of ``values`` as binary values, in the fewest bytes a number that hold them all."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def _unpacked(parts: list[bytes], lengths: list[int]) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, f"u{len(p) // n}").astype(np.int64) for p, n in zip(parts, lengths)])


def _bucket_batch(buckets: int, runs: np.ndarray, doc: np.ndarray, place: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
    """Runs with their places, one row per bucket; ``mark`` is a small number that stays with each run."""
    bucket = (runs % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int32)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(first, len(bucket))
    least = int(doc.min()) if len(doc) else 0
    high = (runs[order] >> np.uint64(32)).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first]), pa.array(np.full(len(first), least, np.int64)),
         pa.array([high[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
         _packed(doc[order] - least, ends), _packed(place[order], ends), _packed(mark[order], ends)],
        names=["bucket", "least", "runs", "doc", "place", "mark"])


def _placed_runs(ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every run of ``SEED_WORDS`` words with its document and place, marked 1 if it is a seed."""
    words, lengths = np.frombuffer(b"".join(texts), np.uint32), np.array([len(t) // 4 for t in texts])
    bounds = np.append(0, np.cumsum(lengths))
    runs = word_runs(words.astype(np.uint64), bounds)
    places = np.flatnonzero(runs != _NONE)
    doc = np.repeat(np.arange(len(texts)), lengths)[places]
    return runs[places], ids[doc], places - bounds[doc], _least_around(runs)[places].astype(np.uint8)


def _run_buckets(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = batch.column(1).to_pylist(), batch.column(0).to_numpy()
        for part in bounded_groups(texts, 2_000_000):
            # Few words at a time fit a processor's cache; many make few rows.
            found = [_placed_runs(ids[part][few], texts[part][few]) for few in bounded_groups(texts[part], 100_000)]
            yield _bucket_batch(buckets, *map(np.concatenate, zip(*found)))


def _spread_buckets(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of frequent runs at each of the ``SPREADS``, marked with their distance; rows are whole sorted documents."""
    waiting = np.zeros((3, 0), np.int64)
    def rows(doc: np.ndarray, place: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
        new = np.diff(doc, prepend=doc[:1] - 1) != 0
        # One number per place, with room between documents so that no pair crosses them.
        base = np.cumsum(np.where(new, np.append(0, place[:-1]) + max(SPREADS) + 1, 0))
        at, found = base + place, []
        for spread in SPREADS:
            other = np.minimum(np.searchsorted(at, at + spread), len(at) - 1)
            i = np.flatnonzero(at[other] == at + spread)
            hashes = _mixed(run[i].view(np.uint64) * _FACTOR + run[other[i]].view(np.uint64) + np.uint64(spread))
            found.append((hashes, doc[i], place[i], np.full(len(i), spread, np.uint8)))
        return _bucket_batch(buckets, *map(np.concatenate, zip(*found)))

    for batch in batches:
        waiting = np.concatenate([waiting, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        whole = int(np.searchsorted(waiting[0], waiting[0, -1])) if waiting.shape[1] else 0
        if whole:
            yield rows(*waiting[:, :whole])
            waiting = waiting[:, whole:]
    if waiting.shape[1]:
        yield rows(*waiting)


def _shared_runs(buckets: int, bucket: pa.Table) -> tuple[np.ndarray, ...]:
    """Run, document, place and mark of all runs in several documents, sorted, and where each run starts and ends."""
    parts = {n: bucket.column(n).to_pylist() for n in ("least", "runs", "doc", "place", "mark")}
    lengths = [len(r) // 4 for r in parts["runs"]]
    run = np.frombuffer(b"".join(parts["runs"]), np.uint32).astype(np.int64) * buckets + bucket.column("bucket")[0].as_py()
    doc = _unpacked(parts["doc"], lengths) + np.repeat(np.array(parts["least"], np.int64), lengths)
    place, mark = _unpacked(parts["place"], lengths), _unpacked(parts["mark"], lengths)
    order = np.lexsort((place, doc, run))
    run, doc, place, mark = run[order], doc[order], place[order], mark[order]
    new = np.flatnonzero(np.diff(run, prepend=-1))
    size = np.diff(np.append(new, len(run)))
    shared = np.repeat(doc[new] != doc[new + size - 1], size)
    run, doc, place, mark = run[shared], doc[shared], place[shared], mark[shared]
    new = np.flatnonzero(np.diff(run, prepend=-1))
    size = np.diff(np.append(new, len(run)))
    return run, doc, place, mark, np.repeat(new, size), np.repeat(new + size, size)


def _linked(doc: np.ndarray, start: np.ndarray, end: np.ndarray, frequent: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of :func:`_shared_runs` are linked: those of later documents, and for each one of an earlier document.

    A rare run links all its places in different documents.  A frequent one, if
    they are wanted, links each place with its first place.
    """
    at, rare = np.arange(len(doc)), end - start <= RARE_PLACES
    found = []
    for back in range(1, RARE_PLACES):
        later = at[rare & (at - back >= start)]
        found.append((later, later - back))
    if frequent:
        found.append((at[~rare], start[~rare]))
    later, earlier = (np.concatenate(v) for v in zip(*found))
    apart = doc[later] != doc[earlier]
    return later[apart], earlier[apart]


def _links(buckets: int, bucket: pa.Table) -> pa.Table:
    """Links between places of equal runs and, without ``other``, the places of shared seeds and of frequent runs."""
    run, doc, place, mark, start, end = _shared_runs(buckets, bucket)
    later, earlier = _linked(doc, start, end, frequent=True)
    frequent = end - start > RARE_PLACES
    kept = np.flatnonzero(frequent | (mark == 1))
    none = lambda n, kind: pa.nulls(n, kind)
    links = pa.table([pa.array(doc[later]), pa.array(doc[earlier]), pa.array(place[later], pa.int32()), pa.array(place[earlier], pa.int32()),
                      none(len(later), pa.int64()), none(len(later), pa.int64()), none(len(later), pa.bool_()), none(len(later), pa.bool_())],
                     names=_LINK_NAMES)
    places = pa.table([pa.array(doc[kept]), none(len(kept), pa.int64()), pa.array(place[kept], pa.int32()), none(len(kept), pa.int32()),
                       pa.array(run[kept]), pa.array(doc[start[kept]]), pa.array(mark[kept] == 1), pa.array(frequent[kept])], names=_LINK_NAMES)
    return pa.concat_tables([links, places])


_LINK_NAMES = ["doc", "other", "a", "b", "seed", "first", "chosen", "frequent"]


def _spread_links(buckets: int, bucket: pa.Table) -> pa.Table:
    """Links between places of equal pairs of frequent runs, for both runs of the pair."""
    _, doc, place, spread, start, end = _shared_runs(buckets, bucket)
    later, earlier = _linked(doc, start, end, frequent=False)
    further = np.stack([np.zeros(len(later), np.int64), spread[later]])
    return pa.table([pa.array(np.tile(doc[later], 2)), pa.array(np.tile(doc[earlier], 2)), pa.array((place[later] + further).ravel(), pa.int32()),
                     pa.array((place[earlier] + further).ravel(), pa.int32())], names=_LINK_NAMES[:4])


def long_runs(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``LEAST_WORDS`` words."""
    sums = np.append(np.uint64(0), np.cumsum((words + np.uint64(1)) * _powers(_FACTOR, len(words)), dtype=np.uint64))
    n = max(0, len(words) - LEAST_WORDS + 1)
    return _mixed((sums[len(sums) - n:] - sums[:n]) * _powers(_INVERSE, n))


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, start, missed, words in zip(*(c.to_pylist() for c in batch.columns)):
            runs = long_runs(np.frombuffer(words, np.uint32).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(runs), doc, np.int64)), pa.array(np.arange(start, start + len(runs), dtype=np.int32)),
                 pa.array(np.full(len(runs), missed)), pa.array(runs.view(np.int64))], names=["doc", "place", "missed", "run"])


def chain(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> list[list[int]]:
    """Chains of matches, each match (``n`` words from ``a`` and from ``b``) after the one before in both texts.

    Matches come ordered by ``a``.  A chain scores its matched words less
    ``GAP_COST`` for each word between them in either text.  A Fenwick tree over
    places in the second text holds the best score that ends before each place.
    Chains are taken from the best end down and share no match.
    """
    places = np.unique(b + n)
    rank, room = (np.searchsorted(places, b + n) + 1).tolist(), np.searchsorted(places, b, side="right").tolist()
    a, b, n = a.tolist(), b.tolist(), n.tolist()
    order = sorted(range(len(a)), key=lambda i: a[i] + n[i])
    tree = [(0.0, -1)] * (len(places) + 1)
    score, before, ready = [0.0] * len(a), [-1] * len(a), 0
    for i in range(len(a)):
        while ready < len(order) and a[order[ready]] + n[order[ready]] <= a[i]:
            j = order[ready]
            entry, at = (score[j] + GAP_COST * (a[j] + b[j] + 2 * n[j]), j), rank[j]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            ready += 1
        best, at = (0.0, -1), room[i]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a[i] + b[i])
        score[i], before[i] = (n[i] + gain, best[1]) if best[1] >= 0 and gain > 0 else (n[i], -1)
    used, chains = set(), []
    for i in sorted(range(len(a)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and i not in used:
            used.add(i)
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


def _chains(anchors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document, other document, matches) of each chain of ``LEAST_MATCH`` or more words; rows of ``anchors`` are whole sorted pairs."""
    doc, other, a, b = anchors
    pair = np.flatnonzero((np.diff(doc, prepend=doc[0] - 1) != 0) | (np.diff(other, prepend=other[0] - 1) != 0))
    # Seeds that follow each other at the same distance in both texts are one match.
    new = np.append(True, (np.diff(a - b) != 0) | (np.diff(a) > SEED_WINDOW))
    new[pair] = True
    first = np.flatnonzero(new)
    length = a[np.append(first[1:], len(a)) - 1] - a[first] + SEED_WORDS
    a, b, doc, other = a[first], b[first], doc[first], other[first]
    limits = np.append(np.searchsorted(first, pair), len(first))
    enough = np.add.reduceat(length, limits[:-1]) >= LEAST_MATCH
    for start, end in zip(limits[:-1][enough].tolist(), limits[1:][enough].tolist()):
        all_matches = np.stack([a[start:end], b[start:end], length[start:end]], axis=1)
        agreeing = all_matches[:, 2].tolist()
        for found in chain(*all_matches.T) if end > start + 1 else [[0]]:
            if sum(agreeing[i] for i in found) < LEAST_MATCH:
                continue
            matches = all_matches[found]
            gaps = np.maximum(*(matches[1:, :2] - matches[:-1, :2] - matches[:-1, 2:]).T)
            wide = np.flatnonzero(gaps > LONGEST_GAP) + 1
            for part in np.split(matches, wide) if len(wide) else [matches]:
                if part[:, 2].sum() >= LEAST_MATCH:
                    yield int(doc[start]), int(other[start]), part


def _margin(matches: np.ndarray) -> int:
    """How many words beside a chain its passage may reach into: enough for ``LEAST_WORDS`` on one side alone."""
    return max(MARGIN, LEAST_WORDS - int((matches[-1, :2] + matches[-1, 2] - matches[0, :2]).min()))


def _may_repeat(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether ``LEAST_WORDS`` words in a row of ``x`` have enough words that ``y`` has too; no passage fails this."""
    if min(len(x), len(y)) < LEAST_WORDS * LEAST_SIMILARITY:
        return False
    there = np.sort(y)
    known = np.append(0, np.cumsum(there[np.minimum(np.searchsorted(there, x), len(there) - 1)] == x))
    return len(x) >= LEAST_WORDS and int((known[LEAST_WORDS:] - known[:-LEAST_WORDS]).max()) >= LEAST_WORDS * LEAST_SIMILARITY


def _chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains over anchors in the order of their ``pair``; the last pair of a batch waits for the next batch, which may continue it."""
    def rows(anchors: np.ndarray) -> pa.RecordBatch:
        _, doc, other, a, b = anchors
        found = list(_chains(anchors[1:, np.lexsort((b, a, other, doc))])) if len(doc) else []
        edges = [(max(0, m[0, s] - _margin(m)), m[-1, s] + m[-1, 2] + _margin(m)) for _, _, m in found for s in (0, 1)]
        at = lambda s, e: pa.array([int(x[e]) for x in edges[s::2]], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()), at(0, 0), at(0, 1), at(1, 0),
             at(1, 1), pa.array([f[2].astype(np.int32).tobytes() for f in found], pa.binary())],
            names=["doc", "other", "a_from", "a_to", "b_from", "b_to", "matches"])

    waiting = np.zeros((5, 0), np.int64)
    for batch in batches:
        waiting = np.concatenate([waiting, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        if waiting.shape[1]:
            whole = int(np.searchsorted(waiting[0], waiting[0, -1]))
            if whole:
                yield rows(waiting[:, :whole])
                waiting = waiting[:, whole:]
    yield rows(waiting)


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Most words of a short gap that agree in order (longest common subsequence)."""
    row = [0] * (len(y) + 1)
    for word in x.tolist() if len(y) else []:
        last = 0
        for j, other in enumerate(y.tolist(), 1):
            last, row[j] = row[j], last + 1 if word == other else max(row[j], row[j - 1])
    return row[-1]


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many words agree from the start on."""
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    return int(differ[0]) if len(differ) else n


def extend(pairs: list[tuple[np.ndarray, np.ndarray]], margins: list[int], cost: float) -> np.ndarray:
    """How far the two texts of each pair go on alike: words of each, and how many of them agree.

    After a first difference they go on, by up to the pair's margin of words, to where
    agreeing words outnumber the others the most, each of which counts ``cost``.
    All pairs advance together, by one word of their first texts at a time.
    """
    start = np.array([_agreeing(x, y) for x, y in pairs], np.int64)
    best = np.zeros((len(pairs), 4), np.int64)  # score, words of each text, agreeing words
    going = [i for i, (x, y) in enumerate(pairs) if start[i] < min(len(x), len(y))]
    width = max([margins[i] for i in going], default=0)
    left, right = np.full((len(going), width), -1, np.int64), np.full((len(going), width), -2, np.int64)
    for row, i in enumerate(going):
        for side, words in zip((left, right), pairs[i]):
            words = words[start[i]:start[i] + margins[i]]
            side[row, :len(words)] = words
    # A score is in hundredths; its last eight bits count the agreeing words.
    other, same = round(100 * cost) << 8, (100 << 8) + 1
    skipped = np.arange(width + 1) * other
    scores, found = np.tile(-skipped, (len(going), 1)), np.zeros((len(going), 4), np.int64)
    for i in range(width):
        after = scores - other
        after[:, 1:] = np.where(left[:, i:i + 1] == right, np.maximum(after[:, 1:], scores[:, :-1] + same), after[:, 1:])
        scores = np.maximum.accumulate(after + skipped, axis=1) - skipped
        at = (scores >> 8).argmax(axis=1)
        here = scores[np.arange(len(going)), at]
        better = here >> 8 > found[:, 0]
        found[better] = np.stack([here >> 8, np.full(len(at), i + 1), at, here & 255], axis=1)[better]
    best[going] = found
    return best[:, 1:] + start[:, None]


def align(chains: list[tuple[np.ndarray, np.ndarray, np.ndarray]], cost: float = 1) -> list[tuple[int, int, int, int, float]]:
    """Align pairs of word sequences, each along its chain of matches.

    Returns for each pair start and end in the first, start and end in the
    second, and the share of words that agree in the longer of the two.  Gaps
    between matches are aligned word by word, and both ends reach on over single differences.
    """
    margins = [_margin(m) for _, _, m in chains]
    before = extend([(x[:m[0, 0]][::-1], y[:m[0, 1]][::-1]) for x, y, m in chains], margins, cost)
    after = extend([(x[m[-1, 0] + m[-1, 2]:], y[m[-1, 1] + m[-1, 2]:]) for x, y, m in chains], margins, cost)
    aligned = []
    for (x, y, matches), (x_before, y_before, agree), (x_after, y_after, more) in zip(chains, before.tolist(), after.tolist()):
        matches = matches.tolist()
        at = matches[0][:2]
        for a, b, n in matches:
            if a > at[0] and b > at[1]:
                gap_x, gap_y = x[at[0]:a], y[at[1]:b]
                start = _agreeing(gap_x, gap_y)
                end = _agreeing(gap_x[start:][::-1], gap_y[start:][::-1])
                agree += start + end + _common(gap_x[start:len(gap_x) - end], gap_y[start:len(gap_y) - end])
            agree += int((x[a:a + n] == y[b:b + n]).sum())
            at = (a + n, b + n)
        spans = matches[0][0] - x_before, at[0] + x_after, matches[0][1] - y_before, at[1] + y_after
        aligned.append((*spans, (agree + more) / max(spans[1] - spans[0], spans[3] - spans[2])))
    return aligned


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, chains = [], []
        for r in batch.to_pylist():
            x, y = np.frombuffer(r["x"], np.uint32), np.frombuffer(r["y"], np.uint32)
            if _may_repeat(x, y):
                rows.append(r)
                chains.append((x, y, np.frombuffer(r["matches"], np.int32).reshape(-1, 3) - np.array([r["a_from"], r["b_from"], 0])))
        short = lambda a, a_end, b, b_end, _: min(a_end - a, b_end - b) < LEAST_WORDS
        aligned = align(chains)
        # A single agreeing word beyond a changed one may complete a passage.
        again = [i for i, spans in enumerate(aligned) if short(*spans)]
        for i, spans in zip(again, align([chains[i] for i in again], 0.45)):
            aligned[i] = spans
        yield pa.RecordBatch.from_pylist([
            dict(zip(_PASSAGE.names, (r["doc"], s[0] + r["a_from"], s[1] + r["a_from"], r["other"], s[2] + r["b_from"], s[3] + r["b_from"], s[4])))
            for r, s in zip(rows, aligned) if not short(*s) and s[4] >= LEAST_SIMILARITY], schema=_PASSAGE)


_PASSAGE = pa.schema([("doc_id", pa.int64()), ("start_word", pa.int32()), ("end_word", pa.int32()), ("source_doc_id", pa.int64()),
                      ("source_start", pa.int32()), ("source_end", pa.int32()), ("similarity", pa.float64())])


def _part(start: Column, end: Column) -> Column:
    return F.substring("words", start * 4 + 1, (end - start) * 4)


def _aligned(anchors: DataFrame, words: DataFrame) -> DataFrame:
    """Passages along ``anchors``: shared runs of words at ``a`` in ``doc`` and at ``b`` in the earlier document ``other``."""
    # One number per pair sorts much faster than two ids and two places.
    sorted_pairs = anchors.repartition("doc", "other").select(F.xxhash64("doc", "other").alias("pair"), "*").sortWithinPartitions("pair")
    chains = stage_table(sorted_pairs.mapInArrow(
        _chain_batches, "doc bigint, other bigint, a_from int, a_to int, b_from int, b_to int, matches binary"), "chains")
    # Both sides of a chain are fetched by one join, as whole documents are costly to shuffle.
    side = lambda name, doc, start, end: F.struct(F.lit(name).alias("side"), F.col(doc).alias("at"), F.col(start).alias("start"), F.col(end).alias("end"))
    sides = chains.select("doc", "other", "a_from", "b_from", "matches", F.inline(F.array(
        side("x", "doc", "a_from", "a_to"), side("y", "other", "b_from", "b_to"))))
    sliced = sides.join(words.withColumnRenamed("doc", "at"), "at").withColumn("part", _part(F.col("start"), F.col("end"))) \
        .groupBy("doc", "other", "a_from", "b_from", "matches").agg(
            *[F.first(F.when(F.col("side") == name, F.col("part")), ignorenulls=True).alias(name) for name in ("x", "y")])
    return sliced.mapInArrow(_align_batches, "doc_id bigint, start_word int, end_word int, source_doc_id bigint, "
                                             "source_start int, source_end int, similarity double")


def _missed_passages(places: DataFrame, found: DataFrame, words: DataFrame) -> DataFrame:
    """Equal passages of ``LEAST_WORDS`` or more words around seeds that ``found`` leaves out.

    All seeds of such a passage are shared, so it lies in a stretch of shared seeds
    without a wide gap.  A seed is missed if an earlier document holds it too and
    it lies outside all passages found.  Every run of words with a missed seed is
    compared with those that have the same seed elsewhere, and linked with the
    earliest document that holds it.
    """
    edge = lambda at, step: found.select(F.col("doc_id").alias("doc"), at.alias("place"), F.lit(step).alias("step"),
                                         F.lit(None).cast("bigint").alias("seed"), F.lit(None).cast("bigint").alias("first"))
    marks = places.select("doc", "place", F.lit(0).alias("step"), "seed", "first") \
        .union(edge(F.col("start_word"), 1)).union(edge(F.col("end_word") - SEED_WORDS + 1, -1))
    along = Window.partitionBy("doc").orderBy("place", F.col("step") == 0)
    so_far, earlier = along.rowsBetween(Window.unboundedPreceding, 0), along.rowsBetween(Window.unboundedPreceding, -1)
    is_place = F.col("step") == 0
    gap = F.col("place") - F.max(F.when(is_place, F.col("place"))).over(earlier)
    marked = marks.withColumns({"inside": F.sum("step").over(so_far), "wide": (is_place & (gap > SEED_WINDOW)).cast("int")}) \
        .withColumn("stretch", F.sum("wide").over(so_far)).where(is_place)
    stretch = Window.partitionBy("doc", "stretch")
    reach = SEED_WINDOW - 1
    stretches = stage_table(marked.select(
        "doc", "seed", "place", ((F.col("inside") == 0) & (F.col("first") < F.col("doc"))).alias("missed"),
        F.greatest(F.lit(0), F.min("place").over(stretch) - reach).alias("start"),
        (F.max("place").over(stretch) + SEED_WORDS + reach).alias("end")).where(F.col("end") - F.col("start") >= LEAST_WORDS), "stretches")
    around = stretches.join(stretches.where("missed").select("seed").distinct(), "seed", "left_semi").select(
        "doc", "missed", F.greatest("start", F.col("place") + SEED_WORDS - LEAST_WORDS).alias("start"),
        F.least("end", F.col("place") + LEAST_WORDS).alias("end"))
    # Overlapping surroundings become one; those of missed and of other seeds stay apart.
    order = Window.partitionBy("doc", "missed").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    wanted = around.withColumn("apart", apart.cast("int")).withColumn(
        "area", F.coalesce(F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))) \
        .groupBy("doc", "missed", "area").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = stage_table(wanted.join(words, "doc").select("doc", "start", "missed", _part(F.col("start"), F.col("end"))).mapInArrow(
        _run_batches, "doc bigint, place int, missed boolean, run bigint"), "long_runs")
    # A table of its own lets Spark split the join where a run is frequent.
    earliest = stage_table(runs.groupBy("run").agg(F.min(F.struct("doc", "place")).alias("source"), F.max("missed").alias("any"))
                           .where("any").select("run", "source"), "earliest_runs")
    links = runs.where("missed").join(earliest, "run").where("source.doc < doc")
    # Runs at places in a row are one passage, also where the document repeats words more often than its source.
    links = links.select("doc", F.col("source.doc").alias("other"), "place", F.col("source.place").alias("from"))
    in_a_row = F.col("place") - F.row_number().over(Window.partitionBy("doc", "other").orderBy("place"))
    return links.withColumn("passage", in_a_row).groupBy("doc", "other", "passage").agg(
        F.min("place").alias("start"), (F.max("place") + LEAST_WORDS).alias("end"),
        F.min("from").alias("source_start"), (F.max("from") + LEAST_WORDS).alias("source_end")).select(
            "doc", "start", "end", "other", "source_start", "source_end", F.lit(1.0))


def _copies(words: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has too: ``doc``, ``first`` (the earliest with that text) and the number of words."""
    firsts = words.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    texts = words.select("doc", "digest", (F.length("words") / 4).cast("int").alias("n_words"))
    return stage_table(texts.join(firsts, "digest").where("doc <> first").select("doc", "first", "n_words"), "copies")


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``LEAST_WORDS`` or more words that an earlier document (one with a smaller id) holds too.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (words from 0, end
    exclusive), the same of the earlier document as ``source_doc_id``,
    ``source_start`` and ``source_end``, and ``similarity``, the share of agreeing
    words, ``LEAST_SIMILARITY`` or more.

    A document that equals an earlier one as a whole gives one passage, from the first of them, and takes no part in the
    search.  Every run of ``SEED_WORDS`` words with up to ``RARE_PLACES`` places links all
    documents that hold it.  A more frequent one links each of them with the first
    of them only, so links grow with the documents.  Two frequent runs
    at one of the ``SPREADS`` are together compared like one run.  An edited passage whose runs are
    all frequent, alone and in such pairs, can therefore be missed.  Chains of links with fewer than ``LEAST_MATCH``
    agreeing words are dropped before any text is fetched.  Where this leaves
    shared seeds unexplained, all runs of ``LEAST_WORDS`` words there are compared,
    so that equal passages are found whoever else holds parts of them; where the
    document repeats words more often than its source, the source's part can be shorter.  Ids are
    whole numbers.  Rows with equal id and text are one document.  Rows without id,
    or that share an id but not the text, cannot be told apart and take no part.
    NULL texts are empty.
    """
    repeated = stage_table(docs.groupBy(id).count().where(F.col("count") > 1).select(id), "repeated_ids")
    docs = docs.select(id, text).where(F.col(id).isNotNull())
    again = docs.join(repeated, id, "left_semi").groupBy(id).agg(
        F.min(text).alias("least"), F.max(text).alias("most"), F.count(text).alias("texts"), F.count("*").alias("rows"))
    equal = again.where("least <=> most and texts in (0, rows)").select(id, F.col("least").alias(text))
    docs = docs.join(repeated, id, "left_anti").union(stage_table(equal, "repeated_rows"))
    texts = docs.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    words = stage_table(texts.mapInArrow(_word_batches, "doc bigint, digest binary, words binary"), "words")
    copies = _copies(words)
    link = "doc bigint, other bigint, a int, b int"
    bucket = "bucket int, least bigint, runs binary, doc binary, place binary, mark binary"
    # Parts grow in number with the texts, not in size.
    n_words = words.agg(F.sum(F.length("words"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, n_words // 4 // BUCKET_WORDS)
    searched = words.join(copies, "doc", "left_anti").select("doc", "words")
    links = stage_table(searched.mapInArrow(partial(_run_buckets, buckets), bucket).groupBy("bucket").applyInArrow(
        lambda part: _links(buckets, part), link + ", seed bigint, first bigint, chosen boolean, frequent boolean"), "links")
    frequent = links.where("frequent").select("doc", "a", "seed").repartition("doc").sortWithinPartitions("doc", "a")
    spread = frequent.mapInArrow(partial(_spread_buckets, buckets), bucket).groupBy("bucket").applyInArrow(
        lambda part: _spread_links(buckets, part), link)
    linked = links.where("other is not null").select("doc", "other", "a", "b").union(spread)
    places = links.where("chosen").select("doc", F.col("a").alias("place"), "seed", "first")
    found = stage_table(_aligned(linked, words), "passages")
    return found.union(_missed_passages(places, found, words)).union(copies.where(F.col("n_words") >= LEAST_WORDS).select(
        "doc", F.lit(0), "n_words", "first", F.lit(0), "n_words", F.lit(1.0)))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the white space after each of them."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:max(at, words[start])])
        at = max(at, words[end])
    return "".join(kept) + text[at:]


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every passage cut that an earlier document holds too; the first document keeps it.

    All rows and columns stay, also where little or no text is left.
    """
    spans = repeated_passages(docs, id, text).select("doc_id", F.struct("start_word", "end_word").alias("span")).distinct()
    cuts = stage_table(spans.groupBy(F.col("doc_id").alias(id)).agg(F.collect_list("span").alias("_cuts")), "cuts")
    cut = F.udf(lambda text, spans: spans and text and cut_words(text, [(s.start_word, s.end_word) for s in spans]), "string")
    joined = docs.join(cuts, id, "left")
    return joined.withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(
        cut(F.when(F.col("_cuts").isNotNull(), F.col(text)), "_cuts"))).select(docs.columns)
