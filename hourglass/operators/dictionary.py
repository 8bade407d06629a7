"""Dense id dictionaries: ``key -> 0, 1, 2, ...``, most frequent key first.

Keys are counted with a partial aggregate, sorted globally by (count desc,
key asc) with a range-partitioned sort, and the sorted dictionary is written to
the session's checkpoint folder.  Reading it back gives fixed partitions in a
fixed order, so each key's id is the rows before its partition plus its place
inside it -- consecutive ids without sending the dictionary to one task or to
the Spark driver (only one count per partition travels).

Applying a dictionary is an inner join on the key: NULL and unseen keys drop out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import checkpoint_dir


def fit_index(df: DataFrame, key: str, index_col: str, count_col: str = "n_rows") -> DataFrame:
    """``key, n_rows, index_col`` for every non-NULL key of ``df``.

    Ids follow ``n_rows`` descending, ties by key ascending (code-point order for
    strings, so '10' comes before '9').
    """
    checkpoint_dir(df.sparkSession)
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    # Persisted first so that writing the checkpoint does not sort a second time.
    sorted_counts = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    ordered = sorted_counts.checkpoint(eager=True)
    sorted_counts.unpersist()
    numbered = ordered.withColumns(
        {
            "__pid": F.spark_partition_id(),
            "__local": F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        }
    )
    sizes = {r["__pid"]: r["n"] for r in numbered.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(pid, 0)
    if not offsets:
        offsets = [0]
    start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    return numbered.select(key, count_col, (start + F.col("__local")).alias(index_col))


def apply_index(df: DataFrame, index: DataFrame, key: str, index_col: str) -> DataFrame:
    """Add ``index_col`` by an inner join; rows with NULL or unseen keys are dropped."""
    return df.join(index.select(key, index_col), key, "inner")


def fit_indexes(parts: dict[str, tuple[DataFrame, str]], count_col: str = "n_rows") -> dict:
    """Several string-keyed dictionaries from one sort and one checkpoint.

    ``parts`` maps a name to ``(frame, key column)``; each result has the columns
    ``key, n_rows, index`` (renamed by the caller) with the same ids
    :func:`fit_index` would give.  Sorting by (name, count desc, key) numbers all
    dictionaries in one pass; each name's ids start after the rows of the names
    sorted before it, which one small count per name removes.
    """
    first = next(iter(parts.values()))[0]
    spark = first.sparkSession
    checkpoint_dir(spark)
    union = None
    for name, (df, key) in parts.items():
        keyed = df.where(F.col(key).isNotNull()).select(
            F.lit(name).alias("__side"), F.col(key).cast("string").alias("__key")
        )
        union = keyed if union is None else union.unionByName(keyed)
    counts = union.groupBy("__side", "__key").agg(F.count(F.lit(1)).alias(count_col))
    sorted_counts = counts.orderBy(
        F.col("__side").asc(), F.col(count_col).desc(), F.col("__key").asc()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_counts.checkpoint(eager=True)
    sorted_counts.unpersist()
    numbered = ordered.withColumns(
        {
            "__pid": F.spark_partition_id(),
            "__local": F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        }
    )
    stats = numbered.groupBy("__pid", "__side").agg(F.count(F.lit(1)).alias("n")).collect()
    per_pid: dict[int, int] = {}
    per_side: dict[str, int] = {}
    for r in stats:
        per_pid[r["__pid"]] = per_pid.get(r["__pid"], 0) + r["n"]
        per_side[r["__side"]] = per_side.get(r["__side"], 0) + r["n"]
    offsets, total = [], 0
    for pid in range(max(per_pid, default=-1) + 1):
        offsets.append(total)
        total += per_pid.get(pid, 0)
    side_start, running = {}, 0
    for name in sorted(per_side):
        side_start[name] = running
        running += per_side[name]
    start = F.element_at(
        F.array(*[F.lit(o).cast("long") for o in (offsets or [0])]), F.col("__pid") + 1
    )
    position = start + F.col("__local")
    out = {}
    for name in parts:
        out[name] = numbered.where(F.col("__side") == name).select(
            F.col("__key").alias("key"),
            count_col,
            (position - F.lit(side_start.get(name, 0))).alias("index"),
        )
    return out
