"""Fixed-layout text reports.

Metrics stay typed DataFrames until the very end; only the sink formats them.
A report is a handful of lines, written as one text file in line order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_frame(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """``(line_no, line)`` rows numbered from 1."""
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string"
    )


def write_report(lines: DataFrame, path: str) -> str:
    """Write the ``line`` column of ``(line_no, line)`` rows to one text file, in order,
    at a new ``path`` (an existing one is never replaced)."""
    (
        lines.orderBy("line_no")
        .coalesce(1)
        .select(F.col("line"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path
