"""Helpers the corpus operators share: tables, free column names, written steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.session import run_dir
from hourglass.sources.tables import read_table

# A word is a run of characters other than a space and the five controls 0x09-0x0D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table under ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores in front, so that no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def written(df: DataFrame, job: str, part: str = "rows") -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    several uses do not run the plan again.
    """
    path = f"{run_dir(df.sparkSession, job)}/{part}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_n_chars(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_chars``, where it has one, set to the length of its text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length(F.coalesce(F.col(text), F.lit(""))).cast(kind))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def small_batches(
    batches: Iterable[pa.RecordBatch], name: str, limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose ``name`` texts hold about ``limit`` bytes.

    One text longer than that makes a slice of its own.
    """
    for batch in batches:
        texts = column(batch, name)
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
