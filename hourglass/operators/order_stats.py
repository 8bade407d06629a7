"""Exact order statistics without sorting the data or sending it to one task.

``select_ranks`` finds the values at given 0-based ranks of a numeric column,
optionally per group, by repeated range narrowing:

1. one aggregate gives each group's count, minimum and maximum;
2. each pass cuts every open range ``[lo, hi]`` into ``buckets`` equal-width
   buckets and counts rows per bucket (with the bucket's smallest and largest
   value) in a partial, map-side aggregate.  With a few open ranges the small
   histogram is collected; with many, a window over each range's buckets picks,
   on the executors, the one bucket that holds each wanted rank, so only one row
   per wanted rank reaches the Spark driver;
3. that bucket, narrowed to the values actually present, is the next range; a
   range whose ends meet is the answer.

The end points of a range always land in different buckets, so every pass
removes at least one distinct value and the loop ends; in practice a handful of
passes suffice (about ``log(distinct values) / log(buckets)``).  Repeated values,
however hot, only raise a count.

Everything built on this -- file-order splits, contiguous folds, exact medians
and percentiles -- becomes a plain filter or comparison with a literal, which
Catalyst can push into the Parquet scan.

:func:`grouped_medians_frame` serves any number of groups: groups small enough
to hold in one task use Spark's exact ``median``; only the few large ("hot")
groups are narrowed, so no group's values ever have to fit in one task.
"""

from __future__ import annotations

import sys
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
)
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 4096
# Open ranges times buckets up to which a pass collects the whole histogram.
SMALL_HISTOGRAM_ROWS = 65_536
# Groups with more values than this are narrowed instead of held in one task.
HOT_GROUP_ROWS = 1_000_000


@dataclass
class _Target:
    key: tuple
    rank: int  # rank within the group, 0-based
    lo: object
    hi: object
    below: int = 0  # rows of the group with a value < lo
    value: object = None
    done: bool = False


def _is_fractional(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    return isinstance(dtype, (DoubleType, FloatType, DecimalType))


def _bucket_expr(value: Column, lo: Column, hi: Column, buckets: int, fractional: bool) -> Column:
    """Monotone bucket number in [0, buckets - 1]; hi goes to the last.

    Bucket 0 holds ``lo`` alone, so every pass narrows a range, whatever its values.
    """
    if fractional:
        # Halving keeps hi - lo finite; infinite values are placed like the largest finite ones.
        low, high = F.lit(-sys.float_info.max), F.lit(sys.float_info.max)
        half_value, half_lo, half_hi = (
            F.greatest(F.least(x.cast("double"), high), low) / 2.0 for x in (value, lo, hi)
        )
        num, den = half_value - half_lo, half_hi - half_lo
    else:
        # A range of more than 63 bits has no integer width; a double places its values.
        num, den = (
            F.coalesce(
                F.try_subtract(x, lo).cast("double"), x.cast("double") - lo.cast("double")
            )
            for x in (value, hi)
        )
    ratio = F.coalesce(F.try_divide(num, den), F.lit(1.0))
    spread = F.least(F.greatest(F.floor(ratio * buckets), F.lit(1)), F.lit(buckets - 1))
    return F.when(value == lo, F.lit(0)).otherwise(spread).cast("int")


def select_ranks(
    df: DataFrame,
    value_col: str,
    ranks: Callable[[int], Iterable[int]],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> dict[tuple, tuple[int, dict[int, object]]]:
    """Values at 0-based ranks of ``value_col`` (NULLs ignored), per group.

    ``ranks(n)`` gives the wanted ranks for a group of ``n`` non-null values; ranks
    outside ``[0, n)`` are ignored.  Returns ``{group_key: (n, {rank: value})}``;
    the key is ``()`` without groups.  The caller should pass a frame that is
    cheap to re-read (a pruned scan or a persisted frame): it is read once per
    pass.  The driver holds one small record per group and wanted rank.
    ``buckets`` fixes the buckets per range; by default a pass uses as many as
    keep the collected histogram within ``SMALL_HISTOGRAM_ROWS`` rows (at least
    ``DEFAULT_BUCKETS``), so few open ranges narrow faster.
    """
    if buckets is not None and buckets < 2:
        raise ValueError("buckets must be at least 2")
    spark = df.sparkSession
    keys = list(group_cols) if group_cols else ["__g"]
    data = df if group_cols else df.withColumn("__g", F.lit(0))
    value = F.col(value_col)
    data = data.select(*keys, value.alias("__v")).where(F.col("__v").isNotNull())
    fractional = _is_fractional(df, value_col)
    value_type = df.schema[value_col].dataType
    key_fields = [data.schema[k] for k in keys]

    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi")
    )
    counts: dict[tuple, int] = {}
    targets: list[_Target] = []
    for row in stats.collect():
        key = tuple(row[k] for k in keys)
        n = row["__n"]
        counts[key] = n
        for r in sorted(set(int(r) for r in ranks(n))):
            if 0 <= r < n:
                t = _Target(key, r, row["__lo"], row["__hi"])
                if t.lo == t.hi:
                    t.value, t.done = t.lo, True
                targets.append(t)

    bracket_schema = StructType(
        [StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            StructField("__bid", LongType(), False),
            StructField("__lo", value_type, False),
            StructField("__hi", value_type, False),
        ]
    )
    target_schema = StructType(
        [
            StructField("__tid", LongType(), False),
            StructField("__bid", LongType(), False),
            StructField("__local", LongType(), False),
        ]
    )
    while True:
        open_targets = [t for t in targets if not t.done]
        if not open_targets:
            break
        bracket_ids: dict[tuple, int] = {}
        for t in open_targets:
            bracket_ids.setdefault((t.key, t.lo, t.hi, t.below), len(bracket_ids))
        per_range = buckets or max(DEFAULT_BUCKETS, SMALL_HISTOGRAM_ROWS // len(bracket_ids))
        if len(bracket_ids) * per_range <= SMALL_HISTOGRAM_ROWS:
            chosen = _narrow_small(data, keys, bracket_ids, open_targets, per_range, fractional)
        else:
            chosen = _narrow_distributed(
                spark, data, keys, bracket_ids, open_targets, per_range, fractional,
                bracket_schema, target_schema,
            )
        for tid, start, lo, hi in chosen:
            t = open_targets[tid]
            t.lo, t.hi, t.below = lo, hi, t.below + start
            if t.lo == t.hi:
                t.value, t.done = t.lo, True
        if len(chosen) != len(open_targets):  # pragma: no cover - counts always cover ranks
            raise RuntimeError("rank not found while narrowing")

    out: dict[tuple, tuple[int, dict[int, object]]] = {}
    for key, n in counts.items():
        public = key if group_cols else ()
        out[public] = (n, {})
    for t in targets:
        public = t.key if group_cols else ()
        out[public][1][t.rank] = t.value
    return out


def _narrow_small(data, keys, bracket_ids, open_targets, buckets, fractional):
    """One pass for a few open ranges: tag rows with a CASE expression, collect the
    per-bucket histogram (at most ``SMALL_HISTOGRAM_ROWS`` rows) and pick buckets
    on the Spark driver."""
    value = F.col("__v")
    bracket_id = bucket = None
    for (key, lo, hi, _), bid in bracket_ids.items():
        cond = (value >= F.lit(lo)) & (value <= F.lit(hi))
        for k, kv in zip(keys, key):
            cond = cond & F.col(k).eqNullSafe(F.lit(kv))
        b = _bucket_expr(value, F.lit(lo), F.lit(hi), buckets, fractional)
        if bracket_id is None:
            bracket_id, bucket = F.when(cond, F.lit(bid)), F.when(cond, b)
        else:
            bracket_id, bucket = bracket_id.when(cond, F.lit(bid)), bucket.when(cond, b)
    hist = (
        data.select(bracket_id.alias("__bid"), bucket.alias("__k"), value)
        .where(F.col("__bid").isNotNull())
        .groupBy("__bid", "__k")
        .agg(F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__blo"),
             F.max("__v").alias("__bhi"))
        .collect()
    )
    per_bracket: dict[int, list] = {}
    for row in hist:
        per_bracket.setdefault(row["__bid"], []).append(row)
    for rows in per_bracket.values():
        rows.sort(key=lambda r: r["__k"])
    chosen = []
    for tid, t in enumerate(open_targets):
        bid = bracket_ids[(t.key, t.lo, t.hi, t.below)]
        local, seen = t.rank - t.below, 0
        for row in per_bracket.get(bid, []):
            if local < seen + row["__c"]:
                chosen.append((tid, seen, row["__blo"], row["__bhi"]))
                break
            seen += row["__c"]
    return chosen


def _narrow_distributed(
    spark, data, keys, bracket_ids, open_targets, buckets, fractional, bracket_schema,
    target_schema,
):
    """One pass for many open ranges: join rows to a broadcast table of ranges,
    histogram per range, and pick each wanted bucket with a window on the
    executors, so only one row per wanted rank is collected."""
    brackets = spark.createDataFrame(
        [(*key, bid, lo, hi) for (key, lo, hi, _), bid in bracket_ids.items()],
        bracket_schema,
    )
    wanted = spark.createDataFrame(
        [
            (i, bracket_ids[(t.key, t.lo, t.hi, t.below)], t.rank - t.below)
            for i, t in enumerate(open_targets)
        ],
        target_schema,
    )
    b = brackets.alias("b")
    joined = data.alias("d").join(
        F.broadcast(b), [F.col(f"d.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    ).where((F.col("d.__v") >= F.col("b.__lo")) & (F.col("d.__v") <= F.col("b.__hi")))
    bucket = _bucket_expr(F.col("d.__v"), F.col("b.__lo"), F.col("b.__hi"), buckets, fractional)
    hist = (
        joined.select(F.col("b.__bid").alias("__bid"), bucket.alias("__k"),
                      F.col("d.__v").alias("__v"))
        .groupBy("__bid", "__k")
        .agg(F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__blo"),
             F.max("__v").alias("__bhi"))
    )
    w = Window.partitionBy("__bid").orderBy("__k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = hist.withColumn("__end", F.sum("__c").over(w)).withColumn(
        "__start", F.col("__end") - F.col("__c")
    )
    rows = (
        cumulative.join(F.broadcast(wanted), "__bid")
        .where((F.col("__local") >= F.col("__start")) & (F.col("__local") < F.col("__end")))
        .select("__tid", "__start", "__blo", "__bhi")
        .collect()
    )
    return [(r["__tid"], r["__start"], r["__blo"], r["__bhi"]) for r in rows]


def kth_smallest(df: DataFrame, value_col: str, k: int):
    """The value at 0-based rank ``k`` of ``value_col`` (NULLs ignored), or None."""
    result = select_ranks(df, value_col, lambda n: [k])
    if not result:
        return None
    return result[()][1].get(k)


def median_ranks(n: int) -> list[int]:
    """The one or two middle ranks of n values."""
    return [(n - 1) // 2, n // 2] if n > 0 else []


def median_from(n: int, values: dict[int, object]) -> float | None:
    if n == 0:
        return None
    return (float(values[(n - 1) // 2]) + float(values[n // 2])) / 2.0


def percentile_ranks(p: float) -> Callable[[int], list[int]]:
    def ranks(n: int) -> list[int]:
        if n == 0:
            return []
        r = p * (n - 1)
        return [math.floor(r), math.ceil(r)]

    return ranks


def percentile_from(n: int, values: dict[int, object], p: float) -> float | None:
    """Linear interpolation at rank ``p * (n - 1)``, as NumPy's default percentile."""
    if n == 0:
        return None
    r = p * (n - 1)
    lo, hi = math.floor(r), math.ceil(r)
    v_lo, v_hi = float(values[lo]), float(values[hi])
    return v_lo + (r - lo) * (v_hi - v_lo)


def exact_median(df: DataFrame, value_col: str) -> tuple[int, float | None]:
    """``(n, median)`` of the non-null values; the mean of the middle two when n is even."""
    result = select_ranks(df, value_col, median_ranks)
    if not result:
        return 0, None
    n, values = result[()]
    return n, median_from(n, values)


def exact_percentile(df: DataFrame, value_col: str, p: float) -> tuple[int, float | None]:
    """``(n, percentile)`` by linear interpolation between closest ranks."""
    result = select_ranks(df, value_col, percentile_ranks(p))
    if not result:
        return 0, None
    n, values = result[()]
    return n, percentile_from(n, values, p)


def grouped_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> dict[tuple, float | None]:
    """Exact median per group by narrowing, collected as a dict (for a modest
    number of groups, such as years)."""
    result = select_ranks(df, value_col, median_ranks, group_cols=group_cols)
    return {key: median_from(n, values) for key, (n, values) in result.items()}


def grouped_medians_frame(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """``group_cols..., median`` for every group with a non-null value, exactly.

    Groups with at most ``hot_rows`` values use Spark's exact ``median`` (their
    values fit in one task); the rest -- at most ``rows / hot_rows`` groups -- are
    narrowed with :func:`select_ranks`.  NULL group keys form a group.
    """
    spark = df.sparkSession
    values = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    sizes = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    hot = sizes.where(F.col("__n") > hot_rows).drop("__n").collect()
    key_schema = StructType([values.schema[g] for g in group_cols])
    if not hot:
        return values.groupBy(*group_cols).agg(F.median(value_col).alias("median"))
    hot_keys = spark.createDataFrame([tuple(r) for r in hot], key_schema).alias("h")
    v = values.alias("v")
    match = [F.col(f"v.{g}").eqNullSafe(F.col(f"h.{g}")) for g in group_cols]
    small = (
        v.join(F.broadcast(hot_keys), match, "left_anti")
        .groupBy(*group_cols)
        .agg(F.median(value_col).alias("median"))
    )
    hot_rows_df = v.join(F.broadcast(hot_keys), match, "left_semi")
    narrowed = grouped_medians(hot_rows_df, value_col, group_cols)
    hot_result = spark.createDataFrame(
        [(*key, m) for key, m in narrowed.items()],
        StructType(list(key_schema.fields) + [StructField("median", DoubleType(), True)]),
    )
    return small.unionByName(hot_result)
