"""Links and groups equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm import embeddings


def plain(vectors, least=0.95):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    while True:
        new = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
        if (new == label).all():
            return linked.sum(axis=1).tolist(), label.tolist()
        label = new


def made_vectors(dimensions, seed):
    """Groups of close vectors around made-up centres, some chained, some exact or scaled copies, and single ones."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(size=(150, dimensions))]
    for spread in (0.0, 0.1, 0.2, 0.3):
        parts += [rng.normal(size=dimensions) + spread * rng.normal(size=(rng.integers(2, 60), dimensions)) for _ in range(5)]
    x = np.concatenate(parts)
    x[5] = 3 * x[6]
    return rng.permutation(x).astype(np.float32)


@pytest.mark.parametrize("dimensions, residents", [(64, 4096), (64, 40), (20, 30), (3, 100)])
def test_links_equal_all_pairs(spark, monkeypatch, dimensions, residents):
    monkeypatch.setattr(embeddings, "RESIDENTS", residents)
    x = made_vectors(dimensions, residents)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(df).collect()}
    links, groups = plain(x)
    assert got == {i: (links[i], groups[i]) for i in range(len(x))}


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1.0, 1.0]), (4, [1.0, 2.0, 3.0]), (5, [1.0, 2.0, 3.1]), (6, [5.0]), (7, [5.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(df, least_cosine=0.99).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6)}


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [None, 1.0], 0), (6, [nan, 1.0], 0), (7, [inf, 1.0], 0),
            (8, [1.0, 2.0, 0.0], 0), (9, [], 0), (None, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, kept int")
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.near_duplicate_vectors(df).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, True)} | {i: (0, i, True) for i in range(3, 10)}
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0
