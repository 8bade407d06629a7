"""Nearest vectors against all pairs, on made-up vectors and on the embeddings."""

import numpy as np
import pytest

from hourglass.plans import neighbours
from tests.conftest import sf_dir


def test_neighbours_in_clusters_are_found_in_few_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 64))
    x = centres[rng.choice(12, 900, p=[0.34] + [0.06] * 11)] + 0.3 * rng.normal(size=(900, 64))
    x[10] = x[11] = x[12]  # equal vectors are neighbours of each other
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(1000 + i, v, "x") for i, v in enumerate([None, [], [0.0] * 64, [float("nan")] * 64, [1.0] * 63, [None] * 64])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = neighbours.nearest_vectors(df).collect()
    assert sorted((r.vec_id, r.rank) for r in got) == [(i, k) for i in range(900) for k in range(1, 11)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    last = np.sort(cosine, axis=1)[:, -10]
    assert all(abs(r.similarity - cosine[r.vec_id, r.neighbour_id]) < 1e-6 for r in got)
    assert np.mean([r.similarity >= last[r.vec_id] - 1e-9 for r in got]) >= 0.9
    assert {r.neighbour_id for r in got if r.vec_id == 10 and r.rank <= 2} == {11, 12}


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors_have_few_neighbours(spark, n):
    df = spark.createDataFrame([(i, [1.0 + i] + [1.0] * 63) for i in range(n)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(df).count() == n * (n - 1)


def test_most_true_neighbours_of_the_embeddings_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 100)
    vectors = spark.read.parquet(f"{sf_dir('sf0.1')}/embeddings.parquet")
    assert neighbours.share_found(neighbours.nearest_vectors(vectors), vectors) >= 0.9


def test_near_lists_share_what_is_read_for_them():
    sizes = np.array([900, 1000, 1100, 5000, 0, 1000])
    order = np.argsort(np.abs(np.arange(6)[:, None] - np.arange(6)), axis=1, kind="stable")
    first, pieces = neighbours.shared_blocks(sizes, order, 2000)
    assert first.tolist() == [0, 0, 1, 2, 0, 5]
    assert pieces.tolist() == [1, 1, 1, 3, 1, 1]
