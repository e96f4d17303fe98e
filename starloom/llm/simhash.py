"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import stage_table

HASH_SEED = 42
#: Byte n holds the bits of n, one in each byte of a 64-bit word, so that adding words counts bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
#: Postings with more fingerprints than this are linked through shared neighbours instead of pair by pair.
LARGE_POSTING = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    every run of ``shingle_words`` words counts, repeats included.  A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    total = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), HASH_SEED) for run in runs), np.uint64, total)
    spread = _SPREAD[hashes.view(np.uint8).reshape(total, 8)]
    counts = np.zeros(64, np.int64)
    for start in range(0, total, 255 * 4096):  # a byte counts to 255
        part = spread[start:start + 255 * 4096]
        sums = np.add.reduceat(part, np.arange(0, len(part), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, out: str = "fingerprint",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with each text's :func:`fingerprint` as a signed bigint."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints, pa.int64())],
                                             names=[*batch.schema.names[1:], out])

    rows = docs.select(F.col(text).alias("_text"), *keep)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(work, f"{schema}, `{out}` bigint")


def _position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two fingerprints within ``max_bits`` bits share entirely.

    The eight positions form ``max_bits`` + 2 runs (eight at most); each set
    leaves out ``max_bits`` of the runs, so one set avoids all differing bytes.
    """
    runs = np.array_split(range(8), min(8, max_bits + 2))
    return [tuple(int(p) for run in chosen for p in run) for chosen in combinations(runs, len(runs) - max_bits)]


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << 8 * p for p in positions)
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has distinct bigint ``fingerprint`` values with their ``node``.
    An inverted index lists fingerprints by the bytes they hold at sets of
    positions.  Each pair in a posting tallies the positions at which its bytes
    agree; pairs that reach 8 - ``max_bits`` are verified by counting bits.

    A posting with more than ``LARGE_POSTING`` members is not paired.  There, two
    fingerprints within 2 bits have a common neighbour at most one bit away from
    each, and any two with such a neighbour are within 2 bits.  So each member is
    listed under itself and its neighbours, and linked with the smallest member
    listed there: rows grow with the members, and all of them end up connected.
    For a limit of 1 bit, only lists under a member count, and link with that one.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    sets = _position_sets(max_bits)
    index = stage_table(prints.select("node", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_mask(s)).cast("bigint")) for s in sets])).alias("set", "bytes")), "index")
    sizes = index.groupBy("set", "bytes").agg(F.count("*").alias("members")).where("members > 1")
    index = stage_table(index.join(sizes, ["set", "bytes"]), "postings")

    small = index.where(F.col("members") <= LARGE_POSTING).drop("members")
    x, y = small.alias("x"), small.alias("y")
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    shared = sum((F.shiftrightunsigned(differing, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(8))
    pairs = x.join(y, (F.col("x.set") == F.col("y.set")) & (F.col("x.bytes") == F.col("y.bytes"))
                   & (F.col("x.fingerprint") < F.col("y.fingerprint")))
    pairs = pairs.where((shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    free = F.array(*[F.array(F.lit(0).cast("bigint"), *[
        F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for p in range(8) if p not in s
        for b in range(8 * p, 8 * p + 8)]) for s in sets])
    near = index.where(F.col("members") > LARGE_POSTING).select(
        "set", "bytes", "node", "fingerprint", F.explode(F.get(free, F.col("set"))).alias("flip"))
    near = stage_table(near.select("set", "bytes", "node", "flip",
                                   F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")), "neighbours")
    centres = near.groupBy("set", "bytes", "near").agg(
        F.min(F.when((F.col("flip") == 0) | F.lit(max_bits == 2), F.col("node"))).alias("centre"),
        F.count("*").alias("listed")).where("listed > 1")
    stars = near.join(centres, ["set", "bytes", "near"]).select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return pairs.union(stars.where("a <> b"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``max_bits`` bits.

    Returns one row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id reachable over links, itself included.
    A NULL or empty text has fingerprint zero and links like any other.  A row
    without id keeps its fingerprint but links with nothing and has no
    component.  Rows that share an id are each returned and count as one node.
    Equal fingerprints are one node of the search, so copies cost nothing there.
    """
    prints = stage_table(add_fingerprints(docs, text, shingle_words, keep=(id,)), "fingerprints")
    nodes = stage_table(prints.where(F.col(id).isNotNull()).groupBy("fingerprint").agg(F.min(id).alias("node")), "nodes")
    components = connected_components(fingerprint_links(nodes, max_bits))
    labels = stage_table(nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "labels")
    return prints.join(labels, "fingerprint", "left").select(
        id, "fingerprint", F.when(F.col(id).isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without id stay, as they belong to no group; of rows that share an id
    all stay or none.
    """
    groups = near_duplicates(docs, id, text, shingle_words, max_bits)
    others = groups.where(F.col(id) != F.col("component_id")).select(id).distinct()
    return docs.join(others, id, "left_anti").select(docs.columns)
