import numpy as np
import pandas as pd
import pytest

from hourglass.operators import factors
from hourglass.operators.factors import top_k_matches, top_k_rows


def _brute(scores, keys, k):
    out = []
    for row in scores:
        order = sorted(
            [j for j in range(len(keys)) if not np.isnan(row[j])],
            key=lambda j: (-row[j], keys[j]),
        )
        out.append(order[:k])
    return out


def test_top_k_rows_breaks_ties_by_key():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 3, size=(50, 30)).astype(float)
    scores[0, :] = 0.0
    scores[1, 5:] = np.nan
    keys = np.array([f"p{j}" for j in range(30)], dtype=object)
    rank = np.argsort(np.argsort(keys.astype(str)))
    cols, vals = top_k_rows(scores, rank, 10)
    brute = _brute(scores, keys, 10)
    for i in range(50):
        assert [c for c in cols[i] if c >= 0] == brute[i]


@pytest.mark.parametrize("cap", [10**9, 600])
def test_top_k_matches_single_and_chunked_catalog(spark, cap):
    rng = np.random.default_rng(1)
    users = [(f"u{i}", [float(v) for v in rng.integers(0, 3, 4)]) for i in range(40)]
    users.append(("zero", [0.0] * 4))
    items = [(str(j), [float(v) for v in rng.integers(0, 3, 4)]) for j in range(25)]
    udf = spark.createDataFrame(users, "username string, features array<float>")
    idf = spark.createDataFrame(items, "product_id string, features array<float>")
    got = top_k_matches(udf, "username", idf, "product_id", 5, max_broadcast_bytes=cap)
    rows = {(r.username, r["rank"]): (r.product_id, r.score) for r in got.collect()}
    keys = np.array([k for k, _ in items], dtype=object)
    mat = np.array([f for _, f in items])
    for name, f in users:
        s = mat @ np.array(f)
        best = _brute(s[None, :], keys, 5)[0]
        assert [rows[(name, r + 1)][0] for r in range(5)] == [keys[j] for j in best]


def test_cosine_neighbours_exclude_self_and_zero_vectors(spark):
    items = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [0.0, 1.0]), ("d", [0.0, 0.0]),
             ("e", [1.0, 1.0])]
    df = spark.createDataFrame(items, "product_id string, features array<float>")
    other = df.withColumnRenamed("product_id", "neighbour_id")
    got = top_k_matches(df, "product_id", other, "neighbour_id", 5, cosine=True,
                        exclude_self=True).collect()
    by = {}
    for r in got:
        by.setdefault(r.product_id, []).append((r["rank"], r.neighbour_id))
    assert "d" not in by
    assert [n for _, n in sorted(by["a"])] == ["b", "e", "c"]
    assert all(n != p for p, lst in by.items() for _, n in lst)


def test_longest_first_finds_the_same_without_comparing_all(monkeypatch):
    rng = np.random.default_rng(2)
    keys = np.array([f"p{j}" for j in range(20_000)], dtype=object)
    rank = np.argsort(np.argsort(keys.astype(str)))
    items = rng.integers(0, 4, (len(keys), 5)) * rng.choice([1.0, 1.0, 1.0, 5.0], (len(keys), 1))
    queries = rng.integers(0, 4, (60, 5)).astype(float)
    queries[:3] = 0.0
    listed = pd.Series([list(rng.choice(keys, i % 7)) for i in range(60)])
    listed[1] = sorted(keys)[:4]
    scores = queries @ items.T
    factors._leave_out(scores, pd.Index(keys), listed)
    expected, values = top_k_rows(scores, rank, 10)
    compared = []
    monkeypatch.setattr(
        factors, "top_k_rows", lambda s, *rest: compared.append(s.size) or top_k_rows(s, *rest)
    )
    catalog = factors._LongestFirst(keys, items, rank)
    places, found = catalog.best(queries, [listed], 10, 512)
    assert (catalog.keys[places] == keys[expected]).all() and np.array_equal(found, values)
    assert sum(compared) < scores.size / 2
