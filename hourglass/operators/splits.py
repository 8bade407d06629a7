"""Splitting rows: by file position, by contiguous folds, by year and at random.

File-order splits never number the rows.  "The first ``floor(ratio * n)`` rows in
``order_col`` order" is the same as ``order_col < v`` where ``v`` is the value at
that rank, and :func:`~hourglass.operators.order_stats.select_ranks` finds ``v``
with a few bounded aggregates.  The split itself is then a filter on a literal
that Catalyst pushes down to the scan.  The order column must be unique.

Random splits hash a key with a seed instead of drawing per partition, so the
same row always lands on the same side, whatever the partitioning, retries or
lost executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.order_stats import select_ranks


@dataclass(frozen=True)
class PositionCut:
    """Where a file-order split falls.

    ``n`` rows were ordered; the first ``k`` are train.  ``value`` is the order
    value of the first dev row (None when every row is train).
    """

    n: int
    k: int
    value: object

    def is_train(self, order: Column) -> Column:
        if self.value is None:
            return F.lit(True)
        return order < F.lit(self.value)

    def side(self, order: Column) -> Column:
        return F.when(self.is_train(order), F.lit("train")).otherwise(F.lit("dev"))


def position_cut(df: DataFrame, order_col: str, ratio: float = 0.8) -> PositionCut:
    """Find the cut of a file-order split: train is the first ``int(n * ratio)`` rows."""
    found = select_ranks(df, order_col, lambda n: [int(n * ratio)])
    n, values = found.get((), (0, {}))
    k = int(n * ratio)
    return PositionCut(n, k, values.get(k))


def ordered_split(df: DataFrame, order_col: str, ratio: float = 0.8) -> DataFrame:
    """Add ``split`` ('train' or 'dev') by position in ``order_col`` order."""
    cut = position_cut(df, order_col, ratio)
    return df.withColumn("split", cut.side(F.col(order_col)))


@dataclass(frozen=True)
class FoldBounds:
    """Contiguous folds over ``m`` ordered rows.

    ``starts`` holds the order value of the first row of folds 1..k-1 (None for an
    empty fold).  The first ``m % k`` folds hold one row more than the rest.
    """

    m: int
    k: int
    starts: tuple

    def fold(self, order: Column) -> Column:
        expr = F.lit(0)
        for start in self.starts:
            if start is not None:
                expr = expr + F.when(order >= F.lit(start), 1).otherwise(0)
        return expr.cast("int")

    def sizes(self) -> list[int]:
        base, extra = divmod(self.m, self.k)
        return [base + (1 if j < extra else 0) for j in range(self.k)]


def contiguous_folds(df: DataFrame, order_col: str, k: int = 5) -> FoldBounds:
    """Unshuffled k-fold boundaries in ``order_col`` order (first ``m % k`` folds larger)."""

    def fold_starts(m: int) -> list[int]:
        base, extra = divmod(m, k)
        starts, pos = [], 0
        for j in range(k - 1):
            pos += base + (1 if j < extra else 0)
            starts.append(pos)
        return starts

    found = select_ranks(df, order_col, fold_starts)
    m, values = found.get((), (0, {}))
    return FoldBounds(m, k, tuple(values.get(p) for p in fold_starts(m)))


def temporal_side(year: Column, cutoff: int = 2014) -> Column:
    """'early' for years up to ``cutoff``, 'late' after it, NULL without a year."""
    return F.when(year <= cutoff, F.lit("early")).when(year > cutoff, F.lit("late"))


def uniform_hash(key: Column, seed: int, purpose: str) -> Column:
    """A number in [0, 1) fixed by (purpose, seed, key) and spread uniformly.

    Different purposes give independent draws, so a sample and a split taken from
    it with the same seed do not line up.
    """
    h = F.xxhash64(F.lit(purpose), F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_rows(
    df: DataFrame, fraction: float = 0.2, seed: int = 42, key: str | None = "row_id"
) -> DataFrame:
    """Bernoulli sample without replacement; a fraction of 1 keeps every row.

    With ``key`` the draw is a hash of the key (reproducible anywhere); without it
    Spark's per-partition sampler is used.
    """
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(uniform_hash(F.col(key), seed, "sample") < fraction)


def random_split_side(
    key: Column, train_fraction: float = 0.8, seed: int = 42
) -> Column:
    """'train' with probability ``train_fraction``, else 'dev', decided by the key."""
    return F.when(
        uniform_hash(key, seed, "split") < train_fraction, F.lit("train")
    ).otherwise(F.lit("dev"))


def random_split(
    df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = "row_id"
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint, complete random parts of about the given weights."""
    if key is None:
        train, dev = df.randomSplit(list(weights), seed=seed)
        return train, dev
    fraction = weights[0] / float(sum(weights))
    side = random_split_side(F.col(key), fraction, seed)
    return df.where(side == "train"), df.where(side == "dev")
