import math
import random

import pytest

from hourglass.operators.order_stats import (
    exact_median,
    exact_percentile,
    grouped_medians,
    select_ranks,
)


def _np_percentile(values, p):
    v = sorted(values)
    r = p * (len(v) - 1)
    lo, hi = math.floor(r), math.ceil(r)
    return v[lo] + (r - lo) * (v[hi] - v[lo])


def test_small_median_and_percentile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_median(df, "v") == (4, 2.5)
    n, p90 = exact_percentile(df, "v", 0.9)
    assert n == 4 and math.isclose(p90, 7.9)


@pytest.mark.parametrize("buckets", [2, 7, 4096])
def test_ranks_match_sorting_with_hot_values(spark, buckets):
    rng = random.Random(7)
    # A third of the rows share one value; the rest spread over a wide range.
    values = [0.0] * 300 + [rng.uniform(-1e6, 1e6) for _ in range(500)] + [28000.0] * 100
    values += [rng.choice([1.5, 2.5, 3.5]) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 5, "v double").repartition(5)
    ranks = [0, 1, 299, 300, 450, 999, 998]
    got = select_ranks(df, "v", lambda n: ranks, buckets=buckets)[()]
    ordered = sorted(values)
    assert got[0] == len(values)
    assert got[1] == {r: ordered[r] for r in ranks}


def test_ranks_of_large_integers(spark):
    ids = [2**62 - i * 3 for i in range(200)] + [-(2**40), 0, 5]
    df = spark.createDataFrame([(i,) for i in ids], "v bigint")
    got = select_ranks(df, "v", lambda n: [0, 100, n - 1], buckets=3)[()][1]
    ordered = sorted(ids)
    assert got == {0: ordered[0], 100: ordered[100], len(ids) - 1: ordered[-1]}


def test_grouped_medians_with_null_group(spark):
    rows = [(2014, 1.0), (2014, 3.0), (2015, 5.0), (None, 7.0), (None, 9.0), (2016, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = grouped_medians(df, "v", ["g"])
    assert got == {(2014,): 2.0, (2015,): 5.0, (None,): 8.0}


def test_percentile_matches_interpolation(spark):
    rng = random.Random(3)
    values = [round(rng.expovariate(0.05), 1) for _ in range(777)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    n, p = exact_percentile(df, "v", 0.9)
    assert n == 777 and math.isclose(p, _np_percentile(values, 0.9), rel_tol=1e-12)


@pytest.mark.parametrize("hot_rows", [10**9, 40])
def test_grouped_medians_frame_with_hot_groups(spark, hot_rows):
    rng = random.Random(5)
    rows = [("hot", float(rng.randrange(100))) for _ in range(400)]
    rows += [(None, float(rng.randrange(10))) for _ in range(55)]
    rows += [(f"g{i % 30}", rng.choice([1.0, 2.0, 2.5, 9.0])) for i in range(200)]
    rows += [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    from hourglass.operators.order_stats import grouped_medians_frame

    got = {r.g: r.median for r in grouped_medians_frame(df, "v", ["g"], hot_rows).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {}
    for g, vs in groups.items():
        s = sorted(vs)
        n = len(s)
        expected[g] = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got == expected


def test_many_groups_use_distributed_narrowing(spark):
    rng = random.Random(9)
    rows = [(i % 40, float(rng.randrange(1000)) / 7) for i in range(4000)]
    rows += [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(3)
    got = grouped_medians(df, "v", ["g"])
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        s = sorted(vs)
        n = len(s)
        assert got[(g,)] == (s[(n - 1) // 2] + s[n // 2]) / 2
