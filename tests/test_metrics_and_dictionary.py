import math
import random

from pyspark.sql import functions as F

from hourglass.operators.dictionary import apply_index, fit_index
from hourglass.operators.metrics import classification_summary, regression_metrics


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").collect()[0]
    assert math.isclose(r["mse"], 5 / 3) and r["n_under"] == 1 and r["n_over"] == 1


def test_classification_metrics_small_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "label int, prediction int")
    assert classification_summary(df) == (0.5, 1, 1, 4)


def test_index_orders_by_count_then_text(spark):
    train = spark.createDataFrame([("b",), ("10",), ("9",), ("b",), (None,)], "k string")
    index = {r.k: r.ix for r in fit_index(train, "k", "ix").collect()}
    assert index == {"b": 0, "10": 1, "9": 2}
    dev = spark.createDataFrame([("b",), ("z",), (None,)], "k string")
    kept = [r.k for r in apply_index(dev, fit_index(train, "k", "ix"), "k", "ix").collect()]
    assert kept == ["b"]


def test_index_is_dense_and_ordered_across_partitions(spark):
    rng = random.Random(11)
    # One key holds a third of the rows; many keys tie on count.
    keys = ["hot"] * 3000 + [f"k{rng.randrange(2000)}" for _ in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(9)
    got = fit_index(df, "k", "ix").collect()
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    expected = sorted(counts, key=lambda k: (-counts[k], k))
    assert sorted(got, key=lambda r: r.ix) == sorted(got, key=lambda r: (-r.n_rows, r.k))
    assert [r.k for r in sorted(got, key=lambda r: r.ix)] == expected
    assert [r.ix for r in sorted(got, key=lambda r: r.ix)] == list(range(len(expected)))


def test_several_dictionaries_from_one_sort_match_separate_ones(spark):
    from hourglass.operators.dictionary import fit_indexes

    rng = random.Random(3)
    # Rows made up for the test, with a hot user, a hot product and NULL keys.
    rows = [(rng.choice(["hot"] * 5 + [f"u{i}" for i in range(60)] + [None]),
             rng.choice(["7"] * 4 + [str(p) for p in range(40)] + [None])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "username string, product_id string").repartition(5)
    both = fit_indexes({"user": (df, "username"), "product": (df, "product_id")})
    for name, key in (("user", "username"), ("product", "product_id")):
        alone = {r[key]: (r.n_rows, r.ix) for r in fit_index(df, key, "ix").collect()}
        merged = {r.key: (r.n_rows, r["index"]) for r in both[name].collect()}
        assert merged == alone
