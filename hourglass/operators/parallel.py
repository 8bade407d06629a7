"""Spreading CPU-heavy row work over the whole cluster.

A scan gets one task per file split, and a Parquet file with a single row
group cannot be split, so a small or badly written input can leave per-row work
(the Unicode word regex over long texts, decoding literals, scoring factors) on
one core while the rest idle.  :func:`spread` redistributes such a frame
round-robin -- only when it has fewer partitions than the cluster runs tasks at
once, which never happens for a large input, so large inputs keep their scan
partitioning and pay no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` (default: the cluster's parallelism).

    Meant for frames read straight from storage (scans, filters, projections):
    their partition count is known without running anything.  A frame that went
    through a shuffle already has ``spark.sql.shuffle.partitions`` partitions and
    should not be passed here.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
