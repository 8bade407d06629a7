"""Vector compression and clustering against brute force over made-up vectors."""

import hashlib
import random

import numpy as np
import pytest

from hourglass.llm import centroid_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string, near int, n long"


def vectors(spark, n, seed=1):
    """Clustered vectors with repeats and ties, and rows that must be left out."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [
        (3 * i + 1, [round(x + rng.gauss(0, 0.2), 2) for x in rng.choice(centres)], rng.choice([None, 1, 2]))
        for i in range(n)
    ]
    rows += [(10_000 + i, rows[i % 5][1], 7) for i in range(n // 4)]  # equal vectors
    bad = [None, [], [0.5] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    odd = [(-i, v, 1) for i, v in enumerate(bad)]
    df = spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows + odd], SCHEMA)
    return df.repartition(5), sorted(rows)


def assign(x, centres):
    far = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def means(x, nearest, centres):
    return np.array([
        x[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
        for k, c in enumerate(centres)
    ])


@pytest.mark.parametrize("n", [9, 300])
def test_vector_codes_match_plain_k_means(spark, n):
    df, rows = vectors(spark, n)
    got, books = vector_codes.vector_codes(df)
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 4096).astype(np.int64)
    codes, errors = [""] * len(x), np.zeros(len(x), np.int64)
    for p in range(8):
        part = x[:, 8 * p : 8 * p + 8]
        book = part[:16]
        for _ in range(6):
            book = means(part, assign(part, book)[0], book)
        nearest, far = assign(part, book)
        codes = [c + f"{k:02x}" for c, k in zip(codes, nearest)]
        errors += far
        assert (books[p] == book).all()
    assert sorted((r.vec_id, r.label, r.code, r.error) for r in got.collect()) == sorted(
        ((r[0], r[2], c, e) for r, c, e in zip(rows, codes, errors.tolist())), key=lambda r: r[0]
    )


def test_bounds_settle_most_parts_without_measuring_all_entries():
    rng = np.random.default_rng(3)
    books = rng.integers(-500, 500, (8, 16, 8))
    parts = books[np.arange(8), rng.integers(0, 16, (400, 8))] + rng.integers(-40, 40, (400, 8, 8))
    near, bounds = vector_codes.closest_lists(parts, books, 4)
    later = books + rng.integers(-5, 5, books.shape)
    moved = np.sqrt(((later - books) ** 2).sum(axis=2))
    lead, square, depth = vector_codes.nearest_entries(parts, near, bounds, later, moved)
    far = ((parts[:, :, None] - later) ** 2).sum(axis=3)
    assert (lead == far.argmin(axis=2)).all() and (square == far.min(axis=2)).all()
    assert (depth <= 4).mean() > 0.95


@pytest.mark.parametrize("n", [20, 400])
def test_clusters_match_plain_k_means(spark, n):
    df, rows = vectors(spark, n)
    got, centroids = centroid_clusters.centroid_clusters(df)
    rows.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()))
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 256).astype(np.int64)
    expected = x[:40]
    for _ in range(5):
        expected = means(x, assign(x, expected)[0], expected)
    nearest, far = assign(x, expected)
    assert (centroids == expected).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == {
        r[0]: (k, d) for r, k, d in zip(rows, nearest.tolist(), far.tolist())
    }


def test_full_vectors_are_read_only_where_intervals_overlap():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-200, 200, (5, 16))
    x = centroids[rng.integers(0, 5, 300)] + rng.integers(-20, 20, (300, 16))
    edges = np.linspace(x.min(), x.max() + 1, 17).astype(np.int64)[None].repeat(16, axis=0)
    cells = (np.searchsorted(edges[0], x, "right") - 1).astype(np.uint8)
    read = []
    tables = centroid_clusters.distance_tables(edges, centroids)
    nearest, _ = centroid_clusters.nearest_centroids(lambda r: read.extend(r) or x[r], cells, tables, centroids)
    assert (nearest == assign(x, centroids)[0]).all() and len(read) < 30


def test_empty_tables_of_vectors_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.vector_codes(none)[0].count() == 0
    assert centroid_clusters.centroid_clusters(none)[0].count() == 0


def test_huge_components_are_refused(spark):
    df = spark.createDataFrame([(1, [1e30] * 64, 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="beyond"):
        vector_codes.vector_codes(df)
