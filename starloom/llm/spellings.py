"""Spelling variants: rare words are grouped with the frequent words that they differ from by one character."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage_table

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Least length of words that are compared; two disjoint pairs of letters out of three need five.
LEAST_LENGTH = 7
#: Longest stretch of a word in which a single change is looked for as a whole; longer ones are halved.
WHOLE_REST = 3
#: Letter pairs are counted in so many counters, which some may share.
COUNTERS = 1 << 16


def words_of(text: Column, least_length: int = 1) -> Column:
    """The unbroken runs of ``least_length`` or more letters in a text, A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return F.transform(runs, lambda w: F.translate(w, UPPER, UPPER.lower()))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as a matrix of code points, with their places in ``words``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), n).astype(np.int64)


def _counters(matrix: np.ndarray) -> np.ndarray:
    """The counter of each pair of letters that follow each other."""
    return (matrix[:, :-1] * 1_000_003 + matrix[:, 1:]) % COUNTERS


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each counter's letter pairs occur in the words of one part of the table."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, matrix in _by_length(batch.column(0).to_pylist()):
            total += np.bincount(_counters(matrix).ravel(), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])


def pivots(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of two disjoint letter pairs of each word with the least sum of costs.

    ``costs`` has one row per word and one column per place of a pair.  A pass over
    the places keeps the cheapest single pair so far and the cheapest way to
    add the pair at the current place to one that ends before it.
    """
    n, width = costs.shape
    rows = np.arange(n)
    best = np.zeros(n, np.int64)                     # place of the cheapest pair that ends before the current place
    total, first, second = np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for at in range(2, width):
        best = np.where(costs[:, at - 2] < costs[rows, best], at - 2, best)
        here = costs[rows, best] + costs[:, at]
        better = here < total
        total, first, second = np.where(better, here, total), np.where(better, best, first), np.where(better, at, second)
    return first, second


def _parts(text: str, at: int, after: bool, shorter: int) -> Iterator[str]:
    """What a word shares with one of ``shorter`` letters less, if they differ by one change beside the letter pair at ``at``.

    With ``after``, the change comes after the pair, so all up to the pair's end is
    shared; else all from the pair on is.  Of a longer rest, one half is shared too.
    """
    known, rest = (text[:at + 2], text[at + 2:]) if after else (text[at:], text[:at])
    least = len(rest) - shorter
    name = f"{'<' if after else '>'}{len(text) - shorter}:{known}"
    if least < 0:
        return
    if least <= WHOLE_REST:
        yield name
    else:
        yield f"{name}[{rest[:least // 2]}"
        yield f"{name}]{rest[len(rest) - (least - least // 2):]}"


def _keys(counts: np.ndarray, pivot: bool) -> Callable:
    """Makes the keys of each word: those of its two pivots, or those of all its rarest letter pairs.

    The rarest pairs are the three with the least ``counts``, ties included.
    ``longer`` marks keys for a partner with a letter less.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, made = batch.column(0).to_pylist(), []
            for places, matrix in _by_length(words):
                cost = counts[_counters(matrix)].astype(float)
                rare = cost <= np.partition(cost, 2, axis=1)[:, 2:3]
                if pivot:
                    first, second = pivots(np.where(rare, cost, np.inf))
                    chosen = [(places, first, True), (places, second, False)]
                else:
                    rows, at = np.nonzero(rare)
                    chosen = [(places[rows], at, True), (places[rows], at, False)]
                made += [(xxhash.xxh3_64_intdigest(part), i, shorter) for rows, at, after in chosen
                         for i, p in zip(rows.tolist(), at.tolist()) for shorter in (0, 1) for part in _parts(words[i], p, after, shorter)]
            key, owner, longer = (np.array(v, np.uint64) for v in zip(*made)) if made else (np.zeros(0, np.uint64),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(longer == 1), batch.column(0).take(pa.array(owner)),
                                              batch.column(1).take(pa.array(owner))], names=["key", "longer", "word", "n"])
    return keys


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced character turns into each other, in both directions.

    ``counted`` holds distinct words (``word``) of ``LEAST_LENGTH`` or more characters and a number ``n`` for each.
    Returns ``word``, ``n``, ``near`` and ``near_n``.

    One change leaves one of a word's two pivots whole, and all that lies on its
    other side.  Of two near words, the one whose third rarest letter pair is rarer
    has its pivots among the rarest pairs of the other.  So the pivots' keys are
    joined with the keys of all words' rarest pairs, and the pairs found are verified.
    """
    counted = counted.select("word", F.col("n").cast("bigint").alias("n"))
    found = counted.select("word").mapInArrow(_pair_counts, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = np.zeros(COUNTERS, np.int64)
    for r in found.collect():  # at most COUNTERS rows
        counts[r.counter] = r.n
    keys = "key bigint, longer boolean, word string, n bigint"
    x = counted.mapInArrow(_keys(counts, True), keys).alias("x")
    y = counted.mapInArrow(_keys(counts, False), keys).alias("y")
    near = x.join(y, F.col("x.key") == F.col("y.key")).where(
        ~(F.col("x.longer") & F.col("y.longer")) & (F.levenshtein("x.word", "y.word", 1) == 1))
    both = F.array(*[F.struct(*[F.col(f"{side}.{c}").alias(name) for side, c, name in (
        (a, "word", "word"), (a, "n", "n"), (b, "word", "near"), (b, "n", "near_n"))]) for a, b in ("xy", "yx")])
    return near.select(F.inline(both)).distinct()


def spelling_variants(words: DataFrame, word: str = "word", least_count: int = 2, least_ratio: int = 10) -> DataFrame:
    """Group the spelling variants in a table of words, one row per occurrence.

    Words of ``LEAST_LENGTH`` or more characters that occur ``least_count`` times or more
    are returned once each, with ``n``, how often they occur, and ``n_near``, how many others differ from them by
    one character.  ``form`` is the most frequent of those (ties: the first in code-point order) if it is
    ``least_ratio`` times as frequent or more, ``form_n`` its count; both are NULL otherwise.  ``root`` is where
    following the forms ends, the word itself if it has none.  NULL words are left out.
    """
    counted = stage_table(words.where(F.length(word) >= LEAST_LENGTH).groupBy(F.col(word).alias("word"))
                          .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word_counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    forms = stage_table(near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.n") >= F.col("n") * least_ratio, F.struct("best.word", (-F.col("best.n")).alias("n"))).alias("form")), "forms")
    roots = forms.where("form is not null").select("word", F.col("form.word").alias("root"))
    while True:  # each pass doubles the steps taken; counts grow with every step, so there are few
        roots = stage_table(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return counted.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("form.n").alias("form_n"))
