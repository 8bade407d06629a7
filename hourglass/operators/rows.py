"""Row-level building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.order_stats import exact_percentile


def drop_missing_target(df: DataFrame, target: str = "hours") -> DataFrame:
    """Rows whose target is known (NaN must already be NULL, as the readers ensure)."""
    return df.where(F.col(target).isNotNull())


def binarize_target(
    df: DataFrame, threshold: float, target: str = "hours", out: str = "target_class"
) -> DataFrame:
    """1 when ``target > threshold``, else 0; a tie is 0."""
    return df.withColumn(out, (F.col(target) > F.lit(threshold)).cast("int"))


def trim_upper_tail(
    df: DataFrame, column: str = "hours", p: float = 0.9
) -> tuple[DataFrame, float | None]:
    """Rows with ``column`` at most its exact ``p`` percentile, and that cut-off."""
    _, cutoff = exact_percentile(df.select(column), column, p)
    if cutoff is None:
        return df.limit(0), None
    return df.where(F.col(column) <= F.lit(cutoff)), cutoff


def concat_splits(*parts: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
