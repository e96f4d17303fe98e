"""Secrets in texts: an index of trigrams finds the texts worth searching with each rule."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.runs import bounded_groups


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` for which ``accept``, if given, is true.

    If the pattern has a group called ``secret``, the secret is that group.
    """

    name: str
    pattern: str
    accept: Callable[[re.Match], bool] | None = None


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
    Rule("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("forge_token", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    # Only the first "eyJ" of a run of token characters is tried, as the others fail if it does.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(?P<secret>eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]+)"),
)
#: Most strings that a part of a pattern is spelled out into.
_MOST = 64
#: A query is True (any text), a trigram, or ("and" | "or", queries).
ANY = True


def _combined(how: str, queries: list) -> object:
    """``queries`` under "and" or "or", without parts that say nothing."""
    if how == "or" and any(q is ANY for q in queries):
        return ANY
    parts = list(dict.fromkeys(q for q in queries if q is not ANY))
    return ANY if not parts else parts[0] if len(parts) == 1 else (how, tuple(parts))


def _holding(strings: set[str]) -> object:
    """What holds for every text with one of ``strings``."""
    words = [s.lower().encode() for s in strings]
    return _combined("or", [_combined("and", [w[i:i + 3] for i in range(len(w) - 2)]) for w in words]) if words else ANY


def _derive(node: object) -> tuple[set[str] | None, object]:
    """For a parsed part of a pattern: all strings it can match, if few, and else what its matches must hold."""
    spelled: set[str] | None = {""}
    needs = []
    for kind, value in node:
        exact, need = None, ANY
        if kind is op.LITERAL:
            exact = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            exact = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            exact, need = _derive(value[-1])
        elif kind is op.BRANCH:
            options = [_derive(option) for option in value[1]]
            exact = set().union(*(o for o, _ in options)) if all(o is not None for o, _ in options) else None
            need = _combined("or", [_holding(o) if o is not None else n for o, n in options])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, part = value
            inner, inner_need = _derive(part)
            if inner is not None and (least, most) == (0, 1):
                exact = inner | {""}
            elif least:
                need = _holding(inner) if inner is not None else inner_need
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            exact = {""}
        if exact is not None and len(exact) * len(spelled) <= _MOST:
            spelled = {a + b for a, b in product(spelled, exact)}
        else:  # the strings so far end here
            needs += [_holding(spelled), need if exact is None else ANY]
            spelled = exact if exact is not None else {""}
    if not needs:
        return spelled, ANY
    return None, _combined("and", [*needs, _holding(spelled)])


def trigram_query(pattern: str) -> object:
    """The trigrams that a text must hold, in lower case, for ``pattern`` to match in it.

    True stands for no condition: such a pattern has no mandatory trigram.
    """
    strings, need = _derive(_parser.parse(pattern))
    return _holding(strings) if strings is not None else need


def _trigrams(query: object) -> set[bytes]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return set() if query is ANY else {query}


class TrigramIndex:
    """Postings of the trigrams in ``wanted``: which of some texts hold each of them, upper and lower case alike."""

    def __init__(self, wanted: set[bytes]):
        self.codes = np.array(sorted(int.from_bytes(t, "big") for t in wanted), np.int64)
        self.known = np.zeros(1 << 24, bool)
        self.known[self.codes] = True

    def postings(self, texts: list[str]) -> dict[bytes, np.ndarray]:
        """For each trigram, whether each text holds it."""
        parts = [t.encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n\n", np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        places = np.flatnonzero(self.known[codes])
        ends = np.cumsum([len(p) + 1 for p in parts])
        held = np.zeros((len(self.codes), len(texts) + 1), bool)
        held[np.searchsorted(self.codes, codes[places]), np.searchsorted(ends, places, side="right")] = True
        return {int(c).to_bytes(3, "big"): row[:-1] for c, row in zip(self.codes, held)}


def _matching(query: object, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """Whether each of ``n`` texts fulfils ``query``."""
    if query is ANY:
        return np.ones(n, bool)
    if isinstance(query, bytes):
        return postings[query]
    return (np.logical_and if query[0] == "and" else np.logical_or).reduce([_matching(q, postings, n) for q in query[1]])


class SecretScanner:
    """Searches texts with all rules, each only where the trigrams it needs occur together."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(set().union(*(_trigrams(query) for _, _, query in self.rules)))

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """The spans (kind, start, end) in each text, by start, then in the order of the rules."""
        postings = self.index.postings(texts)
        found: list[list] = [[] for _ in texts]
        for rank, (rule, pattern, query) in enumerate(self.rules):
            part = "secret" if "secret" in pattern.groupindex else 0
            for i in np.flatnonzero(_matching(query, postings, len(texts))):
                found[i] += [(m.start(part), rank, m.end(part)) for m in pattern.finditer(texts[i]) if not rule.accept or rule.accept(m)]
        return [[(self.rules[rank][0].name, start, end) for start, rank, end in sorted(spans)] for spans in found]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The id of each document and its ``spans``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans of one kind do not overlap, those of different kinds may.  NULL texts have none.
    Every row gives a row, also where rows repeat.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in found]
                     for part in bounded_groups(texts) for found in scanner.scan(texts[part])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=[id, "spans"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(work, f"`{id}` {kind}, spans array<struct<kind:string,start:int,end:int>>")
