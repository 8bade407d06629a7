"""Streaming sources and exactly-once outputs.

Append-only results use Spark's file sink, whose commit log already makes them
exactly-once.  Running aggregates are emitted in ``update`` mode through
``foreachBatch``: every micro-batch writes the rows it changed into its own
``batch_id=<n>/attempt=<id>`` folder.  A batch that is re-run after a failure
writes a new attempt instead of overwriting, and readers take exactly one
complete attempt (one with ``_SUCCESS``) per batch, so nothing is ever deleted
and nothing is counted twice.  The latest row per key is the current result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of ``<data_dir>/<name>.parquet`` (a file or a folder of files).

    New files that land under the path are picked up by later micro-batches, in
    the order they arrived.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if _is_dir(spark, path) else _exact_glob(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exact_glob(path: str) -> str:
    """A glob that matches exactly one file.

    The file stream source watches folders; a pattern lets it watch one file.
    Special characters are escaped and the last character is written as a
    one-character class, which still names only this file.
    """
    escaped = "".join("\\" + c if c in "*?[]{}\\" else c for c in path[:-1])
    return f"{escaped}[{path[-1]}]"


def folder_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into a fresh attempt folder of that batch."""
    target = f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """One complete attempt folder per batch, in batch order."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[int, str] = {}
    for status in sorted(fs.globStatus(pattern) or [], key=lambda s: str(s.getPath())):
        attempt = status.getPath().getParent()
        batch = int(str(attempt.getParent().getName()).split("=", 1)[1])
        chosen.setdefault(batch, str(attempt))
    return [chosen[b] for b in sorted(chosen)]


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of every batch (one attempt each) with their ``batch_id``, in one scan."""
    paths = complete_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    data = spark.read.option("basePath", root.rstrip("/")).parquet(*paths)
    return data.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "batch_id")


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row from the last batch that updated each key (NULL keys are keys too).

    ``max_by`` combines map-side, so a key updated by many batches never gathers
    its whole history in one task.
    """
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest")
    )
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])
