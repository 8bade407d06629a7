from pyspark.sql import functions as F

from hourglass.operators.splits import (
    contiguous_folds,
    ordered_split,
    random_split,
    sample_rows,
    temporal_side,
)
from hourglass.plans.prepare import classification_rows, regression_rows


def _reviews(spark, hours):
    """Reviews made up for the test: one per hour value, in row_id order."""
    rows = [
        (i, f"u{i}", h, 1, "7", i % 10, "2015-01-01", "a b", False, 1)
        for i, h in enumerate(hours)
    ]
    return spark.createDataFrame(
        rows,
        "row_id bigint, username string, hours double, products int, product_id string, "
        "page_order int, date string, text string, early_access boolean, page int",
    )


def test_split_then_drop_versus_drop_then_split(spark):
    hours = [None] * 5 + [1.0, 2.0, 3.0, 4.0, 5.0]
    reviews = _reviews(spark, hours).repartition(3)
    reg = regression_rows(reviews)
    assert sorted(r.row_id for r in reg.train().collect()) == [5, 6, 7]
    assert sorted(r.row_id for r in reg.dev().collect()) == [8, 9]
    cls = classification_rows(reviews)
    assert sorted(r.row_id for r in cls.train().collect()) == [5, 6, 7, 8]
    assert sorted(r.row_id for r in cls.dev().collect()) == [9]


def test_ordered_split_uses_position_not_value_gaps(spark):
    df = spark.createDataFrame([(i * i,) for i in range(11)], "k bigint")
    out = ordered_split(df, "k", 0.8).collect()
    train = sorted(r.k for r in out if r.split == "train")
    assert train == [i * i for i in range(8)]


def test_contiguous_fold_sizes(spark):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(12)], "k bigint").repartition(4)
    bounds = contiguous_folds(df, "k", 5)
    folds = [r.f for r in df.select(bounds.fold(F.col("k")).alias("f")).orderBy("k").collect()]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]
    assert bounds.sizes() == [3, 3, 2, 2, 2]


def test_fewer_rows_than_folds(spark):
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    bounds = contiguous_folds(df, "k", 5)
    folds = sorted(r.f for r in df.select(bounds.fold(F.col("k")).alias("f")).collect())
    assert folds == [0, 1]


def test_temporal_side(spark):
    df = spark.createDataFrame([(2014,), (2015,), (None,)], "y int")
    got = [r[0] for r in df.select(temporal_side(F.col("y"))).collect()]
    assert got == ["early", "late", None]


def test_keyed_random_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    train, dev = random_split(df, (0.8, 0.2), seed=42)
    t = {r.row_id for r in train.collect()}
    d = {r.row_id for r in dev.collect()}
    assert not (t & d) and len(t | d) == 5000
    assert abs(len(d) - 1000) < 5 * (0.16 * 5000) ** 0.5
    train2, _ = random_split(df.repartition(7), (0.8, 0.2), seed=42)
    assert {r.row_id for r in train2.collect()} == t


def test_sample_is_a_subset_within_bounds(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    kept = [r.row_id for r in sample_rows(df, 0.2, 42).collect()]
    assert len(kept) == len(set(kept))
    assert abs(len(kept) - 1000) < 5 * (0.16 * 5000) ** 0.5
    assert sample_rows(df, 1.0).count() == 5000
    # Sample and split use independent draws: the sample is not all on one side.
    _, dev = random_split(sample_rows(df, 0.2, 42), (0.8, 0.2), seed=42)
    assert dev.count() > 0


def test_kth_smallest_and_concat_splits(spark):
    from hourglass.operators.order_stats import kth_smallest
    from hourglass.operators.rows import concat_splits

    df = spark.createDataFrame([(5,), (1,), (None,), (3,), (3,)], "v int")
    assert [kth_smallest(df, "v", k) for k in range(5)] == [1, 3, 3, 5, None]
    both = concat_splits(df.where("v > 2"), df.where("v <= 3"))
    assert sorted(r.v for r in both.collect()) == [1, 3, 3, 3, 3, 5]
