"""Many short runs of values held in one flat array, and batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np


def take_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[start:start + length]`` of every run, one after the other."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def sums_of_runs(values: np.ndarray, lengths: list[int]) -> np.ndarray:
    """The sum of each run of ``values``, given the lengths of the runs in order."""
    return np.diff(np.append(0, np.cumsum(values))[np.cumsum(lengths)], prepend=0)


def bounded_groups(texts: list[str], most: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` in order, each with up to ``most`` characters or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size + len(text) > most and i > first:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


class KnownRuns:
    """Remembers the ids of each distinct word, so that repeated words cost one lookup.

    ``learn`` takes new words and returns their ids in one flat array and the
    number of ids of each.  With more than ``most`` words remembered, all are forgotten first.
    """

    def __init__(self, learn: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int):
        self.learn, self.most = learn, most
        self._forget()

    def _forget(self) -> None:
        self.places: dict = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one flat array, and the number of ids of each word."""
        if len(self.places) > self.most:
            self._forget()
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(at < 0)):
            missed = [words[i] for i in missing]
            new = list(dict.fromkeys(missed))
            ids, lengths = self.learn(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            at[missing] = [self.places[w] for w in missed]
        lengths = self.ends[at + 1] - self.ends[at]
        return take_runs(self.ids, self.ends[at], lengths), lengths

    def take(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text, given as the list of its words."""
        ids, lengths = self.find(list(chain.from_iterable(texts)))
        return np.split(ids, np.cumsum(sums_of_runs(lengths, [len(t) for t in texts]))[:-1])
