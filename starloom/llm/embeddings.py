"""Near-duplicate vectors: all pairs above a cosine, found exactly by comparing low-dimensional blocks first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import stage_table

BLOCK_DIMENSIONS = 16
#: Vectors that are held at once to be compared with all that pass by.
RESIDENTS = 16_384
#: Most cells per block; their centres are vectors of the data. More vectors make fuller cells, which are split.
MOST_CELLS = 256
#: Room for rounding in tests that only propose pairs.
_SLACK = 1e-9


class BlockSpace:
    """Unit vectors under a fixed random rotation, cut into blocks with a share of the distance each.

    Two unit vectors of cosine ``c`` are at squared distance 2 - 2c.  If the blocks
    share that distance in proportion to their dimensions, vectors that close are
    within the share of at least one block.
    """

    def __init__(self, dimensions: int, least_cosine: float):
        self.least_cosine = least_cosine
        self.rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]
        self.starts = np.arange(0, dimensions, BLOCK_DIMENSIONS)
        sizes = np.diff(np.append(self.starts, dimensions))
        self.budgets = (2 - 2 * least_cosine) * sizes / dimensions
        self.blocks = [slice(s, s + n) for s, n in zip(self.starts, sizes)]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors scaled to length 1 and rotated, in double precision."""
        vectors = vectors.astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation

    def links(self, x: np.ndarray, y: np.ndarray, block: int, later: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows of ``x`` and ``y`` above the cosine for which ``block`` is the first one within its budget.

        With ``later``, ``x`` is ``y``, and each pair is given once.
        """
        part, found = self.blocks[block], [(np.zeros(0, np.int64),) * 2]
        size = (y[:, part] ** 2).sum(axis=1)
        for start in range(0, len(x), 256):
            some = x[start:start + 256]
            near = (some[:, part] ** 2).sum(axis=1)[:, None] + size - 2 * some[:, part] @ y[:, part].T <= self.budgets[block] + _SLACK
            if later:
                near &= np.arange(start, start + len(some))[:, None] < np.arange(len(y))
            rows = np.flatnonzero(near.any(axis=1))
            near = near[rows] & (some[rows] @ y.T >= self.least_cosine - _SLACK)
            i, j = np.nonzero(near)
            for s in range(0, len(i), 1 << 16):
                a, b = rows[i[s:s + (1 << 16)]], j[s:s + (1 << 16)]
                exact = (some[a] * y[b]).sum(axis=1) >= self.least_cosine
                spent = np.add.reduceat((some[a] - y[b]) ** 2, self.starts, axis=1) / self.budgets
                # Rounding may leave no block within its budget; then the closest one counts.
                first = np.where((spent <= 1).any(axis=1), (spent <= 1).argmax(axis=1), spent.argmin(axis=1))
                mine = exact & (first == block)
                found.append((a[mine] + start, b[mine]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links ``a`` - ``b``."""
    label = np.arange(n)
    while len(a := a[(apart := label[a] != label[b])]):
        b = b[apart]
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label = label[label]
    return label


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Cells:
    """Cells of each block: a vector lives in the cell with the nearest centre.

    It also visits every earlier cell in which a vector within the block's budget
    may live, so that each close pair meets once.  Full cells are split into
    parts; residents of later parts visit the earlier ones.
    """

    def __init__(self, space: BlockSpace, centres: np.ndarray):
        self.space, self.centres = space, centres
        self.parts = np.ones((len(space.blocks), len(centres)), np.int64)

    def homes(self, vectors: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The home cell of each vector, and whether it visits each cell."""
        x, c = vectors[:, self.space.blocks[block]], self.centres[:, self.space.blocks[block]]
        distance = (x ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1) - 2 * x @ c.T
        home = distance.argmin(axis=1)
        between = np.sqrt(np.maximum(((c[:, None] - c) ** 2).sum(axis=2), 0))[home]
        # A cell lies beyond the plane midway between both centres.
        beyond = distance - distance[np.arange(len(x)), home][:, None]
        reach = 2 * between * np.sqrt(self.space.budgets[block]) + _SLACK
        return home, (beyond <= reach) & (np.arange(len(c)) < home[:, None])

    def deal(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(row, block, cell, part, visits) for all places at which each vector is compared."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        for block in range(len(self.space.blocks)):
            home, visited = self.homes(vectors, block)
            own = mixed % self.parts[block][home]
            rows, cells = np.nonzero(visited)
            times = np.concatenate([own + 1, self.parts[block][cells]])
            rows, cells = np.concatenate([np.arange(len(ids)), rows]), np.concatenate([home, cells])
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            rows, cells = np.repeat(rows, times), np.repeat(cells, times)
            yield rows, np.full(len(rows), block), cells, part, (cells != home[rows]) | (part != own[rows])


def _compare(space: BlockSpace, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the residents of each cell part with each other and with its visitors, who come after them.

    Yields for every linked vector and comparison the number of vectors linked, and one vector of its group.
    """
    place, ids, copies, held = None, None, None, None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
        new_ids, new_copies = (batch.column(i).to_numpy() for i in (4, 5))
        vectors = space.rotate(_matrix(batch.column(6)))
        edges = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            if place != tuple(keys[:3, start]):
                place, ids, copies, held = tuple(keys[:3, start]), new_ids[:0], new_copies[:0], vectors[:0]
            x, x_ids, x_copies = vectors[start:end], new_ids[start:end], new_copies[start:end]
            i, j = space.links(x, held, int(place[0]))
            j = j + len(x)
            if not keys[3, start]:
                k, m = space.links(x, x, int(place[0]), later=True)
                i, j = np.append(i, k), np.append(j, m)
            all_ids, all_copies = np.append(x_ids, ids), np.append(x_copies, copies)
            if len(i):
                links = np.bincount(i, all_copies[j], len(all_ids)) + np.bincount(j, all_copies[i], len(all_ids))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(all_ids[linked]), pa.array(links[linked].astype(np.int64)),
                     pa.array(all_ids[local_components(i, j, len(all_ids))[linked]])], names=["a", "links", "b"])
            if not keys[3, start]:
                ids, copies, held = all_ids, all_copies, np.concatenate([x, held])


def near_duplicate_vectors(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding",
                           least_cosine: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is ``least_cosine`` or more, and group them.

    Returns one row per vector: its id, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether it is that one).  Vectors that are NULL or zero, hold NULL or
    non-finite numbers link with nothing.  So do rows without id, whose
    ``component_id`` is NULL and ``kept`` true.  Vectors of each length are compared
    among themselves.

    Equal vectors are compared once.  The others meet in the cells of each block
    of :class:`BlockSpace`, where pairs are verified on all dimensions in double
    precision.  A group of thousands is counted there, never written out as pairs.
    """
    value = F.col(embedding)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id).alias("id"), F.when(F.col(id).isNotNull() & sound, value).alias("v"))
    rows = rows.withColumns({"k1": F.xxhash64("v"), "k2": F.xxhash64(F.lit(1), "v")})
    ones = stage_table(rows.where("v is not null").groupBy("k1", "k2").agg(
        F.min("id").cast("bigint").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")).withColumn("n", F.size("v")), "vectors")
    lengths = [r.n for r in ones.select("n").distinct().orderBy("n").collect()]
    found = stage_table(reduce(DataFrame.union, [_linked(ones.where(F.col("n") == n), n, least_cosine) for n in lengths or [0]]), "vector_links")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = stage_table(ones.select("k1", "k2", F.col("rep").alias("node"), "copies").join(counts, "node", "left")
                        .join(groups, "node", "left"), "vector_groups")
    out = rows.select("id", F.when(F.col("v").isNotNull(), F.col("k1")).alias("k1"), "k2").join(known, ["k1", "k2"], "left").select(
        F.col("id").alias(id), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True)))


def _linked(ones: DataFrame, dimensions: int, least_cosine: float) -> DataFrame:
    """Counts of links of distinct vectors (``a``, ``links``), each with a vector ``b`` of the same group."""
    n = ones.count()
    if not n:
        return ones.select(F.col("rep").alias("a"), F.col("copies").alias("links"), F.col("rep").alias("b"))
    space = BlockSpace(dimensions, least_cosine)
    centres = ones.orderBy("k1", "k2").limit(min(MOST_CELLS, -(-n // RESIDENTS))).select("v").collect()
    cells = Cells(space, space.rotate(np.array([c.v for c in centres])))

    def home_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = space.rotate(_matrix(batch.column(0)))
            counts = np.stack([np.bincount(cells.homes(x, b)[0], minlength=len(cells.centres)) for b in range(len(space.blocks))])
            b, c = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(c), pa.array(counts[b, c])], names=["block", "cell", "n"])

    homes = ones.select("v").mapInArrow(home_counts, "block bigint, cell bigint, n bigint").groupBy("block", "cell").agg(F.sum("n").alias("n"))
    for block, cell, count in homes.collect():  # one row per cell
        cells.parts[block, cell] = -(-count // RESIDENTS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *keys in cells.deal(batch.column(0).to_numpy(), space.rotate(_matrix(batch.column(2)))):
                for s in range(0, len(row), 10_000):
                    taken = pa.array(row[s:s + 10_000])
                    yield pa.RecordBatch.from_arrays([*[pa.array(k[s:s + 10_000].astype(np.int32)) for k in keys],
                                                      *[batch.column(i).take(taken) for i in range(3)]],
                                                     names=["block", "cell", "part", "visits", "rep", "copies", "v"])

    kind = ones.schema["v"].dataType.simpleString()
    dealt = ones.select("rep", "copies", "v").mapInArrow(
        deal, f"block int, cell int, part int, visits int, rep bigint, copies bigint, v {kind}")
    meeting = dealt.repartition("block", "cell", "part").sortWithinPartitions("block", "cell", "part", "visits")
    return meeting.mapInArrow(lambda batches: _compare(space, batches), "a bigint, links bigint, b bigint")
