"""Packing tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.runs import KnownRuns, bounded_groups, sums_of_runs
from starloom.operators.windows import assign_surrogate_key
from starloom.session import stage_table

END_ID = 0
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them, drops white space and merges bytes within words.

    Texts are brought to the tokenizer's normal form, distinct words are split by
    its own pattern, and its model encodes each distinct part once.  That gives
    the ids that encoding whole texts gives, in a fraction of the time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # Left to the tokenizer are texts with special tokens or a sigma, whose lower case depends on its place, and
        # words with characters that Python's tables may not know.
        self.special = [t["content"] for t in parts["added_tokens"]] + ["\u03a3"]
        # The model spells bytes as characters: printable ones as themselves, the others as those from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.spelling = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.known = KnownRuns(self._learn, REMEMBERED_WORDS)
        self.parts = KnownRuns(self._learn_parts, REMEMBERED_WORDS)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split(w) if w.isprintable() else [w] for w in words]
        ids, lengths = self.parts.find(list(chain.from_iterable(parts)))
        return ids, sums_of_runs(lengths, [len(p) for p in parts])

    def _learn_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        def encode(part: str) -> list[int]:
            if not part.isprintable():
                return self.tokenizer.encode(part, add_special_tokens=False).ids
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.spelling)
            return [t.id for t in self.tokenizer.model.tokenize(spelled)]

        ids = list(map(encode, parts))
        return np.array(list(chain.from_iterable(ids)), np.uint32), np.array(list(map(len, ids)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        plain = [not any(s in t for s in self.special) for t in texts]
        # Words end at these three characters at least; other white space within them is left to the pattern.
        found = self.known.take([normalize("NFC", t).lower().replace("\n", " ").replace("\t", " ").split(" ") if p else []
                                 for t, p in zip(texts, plain)])
        return [ids if p else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32)
                for ids, t, p in zip(found, texts, plain)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, which later tasks use again."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, id: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Tokenize each text, end it with id 0, and cut only what is longer than ``capacity``.

    ``tokenizer`` is the path of a tokenizer file on every machine.  Returns one
    row per piece: the document's id, ``piece`` (from 0), ``start`` (ids before
    it), ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit
    numbers, which ``ids`` holds as bytes if ``with_ids``.  A NULL text is empty: its piece is
    the end alone.  Only the id column is carried over.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in bounded_groups(texts):
                rows = [(part.start + i, n, start, len(ids[start:start + capacity]), ids[start:start + capacity].tobytes())
                        for i, ids in enumerate(np.append(x, np.uint32(END_ID)) for x in encoder.encode(texts[part]))
                        for n, start in enumerate(range(0, len(ids), capacity))]
                doc, piece, start, length, data = zip(*rows)
                columns = [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(map(zlib.crc32, data), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(data, pa.binary())] * with_ids, names=names)

    names = [id, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [docs.schema[id].dataType.simpleString(), "int", "bigint", "bigint", "bigint", "binary"]
    return docs.select(id, text).mapInArrow(work, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def _largest_fitting(counts: np.ndarray) -> np.ndarray:
    """For each room, the greatest length still there that fits into it (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """Fillings of ``room``, by falling first length, none of which another one dominates.

    After each choice the rest is filled by the greatest lengths that fit, so
    that no length in a filling can be exchanged for a greater one and none can
    be added.  One length that fills the room dominates all else.
    """
    fits = _largest_fitting(counts)
    first = int(fits[room])
    if not first:
        yield ()
    while first:
        filling, left, spare = [first], room - first, counts.copy()
        spare[first] -= 1
        while left:
            nxt = int(fits[min(left, filling[-1])])
            while nxt and not spare[nxt]:
                nxt = int(fits[nxt - 1])
            if not nxt:
                break
            filling.append(nxt)
            spare[nxt] -= 1
            left -= nxt
        yield tuple(filling)
        first = 0 if first == room else int(fits[first - 1])


def _spread(sums: int, times: int, step: int = 1) -> int:
    """All numbers in ``sums`` with ``step`` added up to ``times`` times; sets of numbers are the bits of an integer."""
    done = 0
    while done < times:
        more = min(done + 1, times - done)
        sums |= sums << more * step
        done += more
    return sums


def _all_fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """Every undominated filling of ``room`` that leaves at most ``waste`` of it, the greatest lengths first.

    A filling is dominated if some of its pieces, or none, can make way for one piece left over that is at least as long
    as they are together: whatever plan uses the filling stays valid if they change places.  None stands for
    a dominated filling that was met on the way, so that a caller can limit the work.
    """
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    copies = counts[lengths].tolist()
    # Of the first 0, 1, 2... lengths: what their pieces may add up to, and the lengths themselves.
    sums, there, every = [1], [0], (2 << room) - 1
    for n, most in zip(lengths, copies):
        found = sums[-1]
        # Where most sums can be reached, the few others are not worth the time to know them.
        if found != every:
            found = _spread(found, min(most, room // n), n) & every
            found = every if 4 * found.bit_count() > 3 * room else found
        sums.append(found)
        there.append(there[-1] | 1 << n)

    def extend(i: int, left: int, filling: tuple[int, ...], one: int, more: int, over: int) -> Iterator[tuple[int, ...] | None]:
        # ``one`` and ``more`` hold the pieces' own lengths and the sums of several; ``over`` the lengths passed with pieces left over.
        others = over | there[i]
        if left <= waste and not others & (2 << left) - 1:
            yield None if others & (_spread(more, left) | _spread(one << 1, left - 1) * (left > 0)) else filling
        for j in range(i - 1, -1, -1):
            if not sums[j + 1] >> max(0, left - waste) & (2 << min(left, waste)) - 1:
                return
            n = lengths[j]
            for times in range(min(copies[j], left // n), 0, -1):
                several = _spread(more, times, n) | _spread(one << n, times - 1, n) | (_spread(1 << 2 * n, times - 2, n) if times > 1 else 0)
                rest = over | (times < copies[j]) << n
                if several & rest:
                    yield None
                else:
                    yield from extend(j, left - times * n, filling + (n,) * times, one | 1 << n, several, rest)
            over |= 1 << n
            if more & over:
                return

    yield from extend(len(lengths), room, (), 0, 0, 0)


def plan_sequences(counts: np.ndarray, capacity: int, steps: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences of ``capacity`` with ``counts[n]`` pieces of each length n: (lengths, how many sequences).

    Bin completion: the longest piece left is completed by a filling of the room
    beside it, and the pattern is used as often as its pieces last.  The first
    descent takes the tightest filling each time; it is the first incumbent.
    The search then returns to other fillings, the tightest first, and leaves a
    branch once its waste rules out fewer sequences than the incumbent has.
    If that does not reach the least number that the total length allows, a second
    search goes through all undominated fillings whose waste a better plan can afford,
    each used as often as it lasts or once.  The plan is optimal if it reaches that
    number or the second search comes to its end.
    Each search stops after ``steps`` fillings with the best plan so far.
    The work depends on ``capacity``, not on the number of pieces.
    """
    total = int(counts @ np.arange(len(counts)))
    optimum = -(-total // capacity)
    best, most = _search(counts, capacity, steps, _tightest, None, float("inf"))
    if most > optimum:
        best, most = _search(counts, capacity, steps, _every, best, most)
    return best or []


def _tightest(rest: np.ndarray, longest: int, capacity: int, waste: float) -> Iterator[tuple[tuple[int, ...], bool]]:
    """Up to 64 patterns with the piece ``longest``, the tightest first, each to be used as often as it lasts."""
    found = []
    for filling in islice(_fillings(rest, capacity - longest), 64):
        found.append((longest, *filling))
        if sum(found[-1]) == capacity:
            break
    return ((pattern, False) for pattern in sorted(found, key=sum, reverse=True))


def _every(rest: np.ndarray, longest: int, capacity: int, waste: float) -> Iterator[tuple[tuple[int, ...], bool]]:
    """All undominated patterns with the piece ``longest``, each to be used as often as it lasts and then only once; () for dominated ones."""
    room = capacity - longest
    for filling in _all_fillings(rest, room, min(room, int(waste))):
        yield from [((), False)] if filling is None else [((longest, *filling), once) for once in (False, True)]


def _search(counts: np.ndarray, capacity: int, steps: int, choices: Callable, best: list | None, most: float) -> tuple[list | None, float]:
    """The best plan among ``best``, of ``most`` sequences, and those that ``choices`` leads to; and its number of sequences."""
    total = int(counts @ np.arange(len(counts)))
    optimum = -(-total // capacity)
    plan: list[tuple[tuple[int, ...], int]] = []
    waste = used = 0
    branches: list[tuple[np.ndarray, int, int, Iterator]] = []
    left = counts.copy()
    while True:
        if not left.any():
            if used < most:
                best, most = plan.copy(), used
        elif used + -(-int(left @ np.arange(len(left))) // capacity) < most:
            longest = int(np.flatnonzero(left)[-1])
            rest = left.copy()
            rest[longest] -= 1
            branches.append((left, waste, used, choices(rest, longest, capacity, (most - 1) * capacity - total - waste)))
        while branches:
            if most <= optimum or steps <= 0 and best is not None:
                return best, most
            left, waste, used, options = branches[-1]
            pattern, once = next(options, (None, False))
            if pattern is None:
                branches.pop()
                continue
            steps -= 1
            if not pattern:
                continue
            need = np.bincount(pattern, minlength=len(left))
            times = int((left[need > 0] // need[need > 0]).min())
            if once and times == 1:  # the same as before
                continue
            if most == float("inf") or waste + capacity - sum(pattern) <= (most - 1) * capacity - total:
                break
        else:
            return best, most
        times = 1 if once else times
        del plan[len(branches) - 1:]
        plan.append((pattern, times))
        left = left - need * times
        waste, used = waste + times * (capacity - sum(pattern)), used + times


def pack_pieces(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``, in as few sequences as possible.

    Only the number of pieces of each length goes to the driver, at most
    ``capacity`` rows; :func:`plan_sequences` turns them into patterns.  Pieces are
    numbered by length, and each stretch of equally long pieces takes the same
    place in consecutive sequences.
    """
    numbered = assign_surrogate_key(pieces, "_place", [F.col("length"), *[F.col(c) for c in order]])
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece has length {length}; the limits are 1 and {capacity}")
        counts[length] = n
    place = np.cumsum(counts) - counts
    stretches, sequence = [], 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            stretches.append((place[length], sequence, offset))
            place[length] += times
            offset += length
        sequence += times
    first, sequences, offsets = np.array(sorted(stretches), np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def locate(number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first, number - 1, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number - 1 - first[at], "offset": offsets[at]})

    return numbered.withColumn("_at", locate("_place")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize, cut and pack ``docs``: the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``."""
    return pack_pieces(stage_table(token_pieces(docs, tokenizer, capacity, id, text), "pieces"), capacity, (id, "piece"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, from pieces that carry their ``ids``.

    A sequence gathers at most its capacity in ids.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
